"""The API event log as typed feeds.

``api_events`` is append-only; a delivery may be repeated, identical in every
column, so a seq identifies an event.  Feeds filter by kind *before*
deduplicating, so the kind predicate reaches the Parquet scan and the
deduplicating shuffle only carries the kinds a job needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_events(events: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """Events of the given kinds, each seq once."""
    if kinds is not None:
        events = events.filter(F.col("kind").isin(list(kinds)))
    return events.dropDuplicates(["seq"])


def feed(t, *kinds: str) -> DataFrame:
    """Distinct events of ``kinds`` from a catalogue's event log."""
    return distinct_events(t.table("api_events"), kinds)


def with_reason(df: DataFrame, reason) -> DataFrame:
    """Tag rejected events: the event columns plus ``reason``."""
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return df.withColumn("reason", reason)
