"""Shared pieces of the streaming jobs.

The event log is read with Spark's file stream source.  A repeated delivery
is identical in every column and shares its seq.  Streams that count or copy
events remember every seq they have taken, so an event counts once however
late it or its copy arrives: there is no watermark that could drop it.  That
state is one number for each event; on an endless log, keep it in the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources import schemas

def event_log_path(t, events_path: str | None = None) -> str:
    """Where the log's files are: an explicit folder or glob, else the
    catalogue's ``api_events`` location (a single file is read as a glob)."""
    return events_path or t.path("api_events") + "*"


def event_stream(spark: SparkSession, t, kinds: list[str] | None = None,
                 events_path: str | None = None, max_files_per_trigger: int | None = None,
                 distinct: bool = True) -> DataFrame:
    """The log's events of ``kinds``; with ``distinct``, repeated deliveries once."""
    reader = spark.readStream.schema(schemas.ddl("api_events"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(event_log_path(t, events_path))
    if kinds:
        events = events.filter(F.col("kind").isin(*kinds))
    return events.dropDuplicates(["seq"]) if distinct else events


def run_to_end(query) -> None:
    """Block until an available-now query has drained its input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
