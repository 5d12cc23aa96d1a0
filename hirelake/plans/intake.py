"""Event-log intake: drop repeated deliveries and split the log into ordered
per-kind feeds.

The feeds are written partitioned by kind; a range shuffle on (kind, seq)
orders them, and because ranges are sampled a large kind (job views) is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import distinct_events

LATE_AFTER_SECONDS = 3600


def kind_stats(events: DataFrame) -> DataFrame:
    """Per kind: distinct events, first and last seq, late (sent more than an
    hour before arrival) and events without a sending time."""
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
            > LATE_AFTER_SECONDS * 1_000_000)
    return events.groupBy("kind").agg(
        F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(F.col("sent_at").isNull()).alias("no_sent_at"))


def write_feeds(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (events.repartitionByRange("kind", "seq").sortWithinPartitions("kind", "seq")
     .write.mode(mode).partitionBy("kind").parquet(path))


def event_log_intake(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Deduplicate the event log, write one seq-ordered feed per kind and
    report per-kind counts from what was written."""
    t = catalog(spark, source)
    events = distinct_events(t.table("api_events"))
    path = new_output_dir(spark, "feeds", out)
    write_feeds(events, path)
    return kind_stats(spark.read.parquet(path))


EVENT_LOG_INTAKE_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM api_events)
SELECT kind, COUNT(*)::BIGINT events, MIN(seq) first_seq, MAX(seq) last_seq,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000)::BIGINT late,
       COUNT(*) FILTER (WHERE sent_at IS NULL)::BIGINT no_sent_at
FROM e GROUP BY kind
"""
