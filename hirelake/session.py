"""Session settings and the shared work folder.

Jobs that write snapshots or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir`` (else the session's warehouse folder)
unless the caller passes an output path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC wall clock, adaptive execution
# (runtime broadcast choice, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "hirelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for a job's written tables: the session's checkpoint
    folder (``spark.checkpoint.dir``), else its warehouse folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``out`` if given, else under the work folder."""
    if out:
        return out.rstrip("/")
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
