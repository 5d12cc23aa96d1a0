"""Text predicates and clean-ups shared by the search and change jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_off(value) -> bool:
    """Optional filters are off for None or the empty string; 0 and False are on."""
    return value is None or (isinstance(value, str) and value == "")


def like_pattern(text: str) -> str:
    """Search text as a LIKE pattern: % and _ stay wildcards, a backslash escapes
    the next character (as in PostgreSQL).  Spark rejects a backslash before an
    ordinary character, so such backslashes are dropped; an escaped %, _ or
    backslash stays escaped.  A trailing lone backslash matches itself."""
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            if i + 1 < len(text):
                nxt = text[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def contains_ci(col: Column, text: str) -> Column:
    """``col ILIKE '%text%'`` with the search text's own wildcards kept."""
    return col.ilike("%" + like_pattern(text) + "%")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or all-space text."""
    return F.when(F.trim(col) == "", F.lit(None).cast("string")).otherwise(col)


def empty_to_null(col: Column) -> Column:
    """NULL for NULL or the empty string (spaces are kept)."""
    return F.nullif(col, F.lit(""))


def capitalize_first(col: Column) -> Column:
    """First character upper-cased, the rest unchanged."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def plain_text(col: Column) -> Column:
    """Lower-cased text without outer white space, for comparing; NULL when blank."""
    return F.nullif(F.lower(F.btrim(col, F.lit(" \t\n\r\x0b\f"))), F.lit(""))
