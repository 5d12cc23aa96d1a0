"""Continuous event-log intake: drop repeated deliveries and append each kind's
events to its feed.

Every micro-batch writes ``feeds/batch_id=<n>/kind=<kind>/`` (seq-ordered
within the batch); a replayed batch overwrites its own folder, so a restart
from the checkpoint neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.intake import kind_stats
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.streaming.common import event_stream, run_to_end


def start_event_intake(spark: SparkSession, source, folder: str,
                       events_path: str | None = None,
                       max_files_per_trigger: int | None = None):
    t = catalog(spark, source)
    events = event_stream(spark, t, None, events_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.repartitionByRange("kind", "seq").sortWithinPartitions("kind", "seq")
         .write.mode("overwrite").partitionBy("kind")
         .parquet(f"{folder}/feeds/batch_id={batch_id}"))

    return (events.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(availableNow=True).start())


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("basePath", f"{folder}/feeds").parquet(f"{folder}/feeds")


def stream_event_intake(spark: SparkSession, source, out: str | None = None,
                        events_path: str | None = None) -> DataFrame:
    """Run the intake stream over everything that has arrived and report per
    kind what the feeds hold."""
    folder = new_output_dir(spark, "stream_event_intake", out)
    run_to_end(start_event_intake(spark, source, folder, events_path))
    return kind_stats(feeds(spark, folder))
