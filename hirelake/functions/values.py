"""Typed reads of raw request-body text (``map<string,string>`` values).

Bodies carry blanks, junk and odd case; every reader returns NULL for text
that does not parse, instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DIGITS_TEXT = r"^[0-9]+$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def body(key: str) -> Column:
    """The raw text of one body key; NULL when the key is missing."""
    return F.col("body").getItem(key)


def has_key(key: str) -> Column:
    return F.array_contains(F.map_keys(F.col("body")), key)


def as_int(text: Column) -> Column:
    """Whole number written in digits (optional sign), else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def as_decimal(text: Column, kind: str) -> Column:
    """Plain decimal text cast to ``kind`` (e.g. ``decimal(12,2)``), else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(kind))


def as_bool(text: Column) -> Column:
    """true/false text (any case, spaces ignored), else NULL."""
    low = F.lower(F.trim(text))
    return (F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def as_date(text: Column) -> Column:
    """ISO date text, else NULL (blank is NULL)."""
    return F.when(F.trim(text) != "", F.trim(text).try_cast("date"))


def as_timestamp(text: Column) -> Column:
    """ISO-8601 timestamp text (offset allowed), else NULL."""
    return F.when(F.trim(text) != "", F.trim(text).try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
