"""Running view counts per active job from the job-view stream.

Views are joined to the active jobs (a static table) and counted in a
streaming aggregation whose state is one row per job.  Each micro-batch's
updated counts go to their own ``batch_id`` folder, overwritten if the batch
is replayed after a failure, so a restart from the checkpoint neither loses
nor double-counts a batch.  The current count of a job is the one from its
latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.streaming.common import event_stream, run_to_end


def start_job_view_counts(spark: SparkSession, source, folder: str,
                          events_path: str | None = None,
                          max_files_per_trigger: int | None = None):
    """Start the counting query (available-now trigger); returns the query."""
    t = catalog(spark, source)
    views = event_stream(spark, t, ["job_view"], events_path, max_files_per_trigger)
    active = (t.table("jobs").filter(F.col("status") == "active")
              .select(F.col("id").alias("job_id")).distinct())
    counts = (views.join(active, views["target_id"] == active["job_id"], "inner")
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("views")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(availableNow=True).start())


def current_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    updates = spark.read.parquet(f"{folder}/updates")
    return updates.groupBy("job_id").agg(
        F.max_by("views", "batch_id").cast("bigint").alias("views"))


def stream_job_views(spark: SparkSession, source, out: str | None = None,
                     events_path: str | None = None) -> DataFrame:
    """Run the view stream over everything that has arrived and return the
    running count per active job."""
    folder = new_output_dir(spark, "stream_job_views", out)
    run_to_end(start_job_view_counts(spark, source, folder, events_path))
    return current_view_counts(spark, folder)


STREAM_JOB_VIEWS_SQL = """
SELECT v.target_id AS job_id, COUNT(DISTINCT v.seq)::BIGINT AS views
FROM api_events v JOIN jobs j ON j.id = v.target_id
WHERE v.kind = 'job_view' AND j.status = 'active'
GROUP BY v.target_id
"""
