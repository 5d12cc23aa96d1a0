"""Writing a job's tables as one committed set.

Each table goes to ``<folder>/<name>`` as Parquet; an empty ``_COMMITTED``
marker is written last, so a reader (or a restarted job) can tell a complete
set from an interrupted one.  The written tables are read back, which cuts
lineage for whatever consumes them next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
                 mode: str = "errorifexists") -> dict[str, DataFrame]:
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{folder}/{name}")
    spark.createDataFrame([("ok",)], "state string").coalesce(1).write.mode(mode).json(
        f"{folder}/{COMMIT_MARKER}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the
    session's checkpoint folder, else a written table in the work folder.

    Used where one result feeds several branches that must see the very same
    rows (for example values derived from partition ids)."""
    from hirelake.session import new_output_dir
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.json(f"{folder}/{COMMIT_MARKER}").limit(1).collect()
        return True
    except AnalysisException:
        return False
