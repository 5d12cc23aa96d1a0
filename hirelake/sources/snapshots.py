"""Typed snapshot loading, schema conforming and result export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources import schemas
from hirelake.sources.catalog import catalog


class SchemaMismatch(ValueError):
    pass


def check_schema(spark: SparkSession, path: str, table: str) -> None:
    """Fail when a file lacks a declared column or stores it with another type.
    An int column may be declared bigint: it reads without loss.  Only the Parquet
    footer is read."""
    found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
    for name, kind in schemas.TABLES[table]:
        if name not in found:
            raise SchemaMismatch(f"{table}: missing column {name}")
        widened = (found[name], kind) == ("int", "bigint")
        if not widened and found[name].replace(" ", "") != kind.replace(" ", ""):
            raise SchemaMismatch(f"{table}.{name}: stored as {found[name]}, declared {kind}")


def load_snapshots(spark: SparkSession, source, out: str | None = None,
                   tables: list[str] | None = None) -> DataFrame:
    """Read each snapshot table with its declared schema (checked against the
    files), write typed copies and report rows, distinct ids and NULL ids."""
    t = catalog(spark, source)
    names = tables or schemas.SNAPSHOT_TABLES
    if t.root is not None:
        for name in names:
            if name not in t.frames:
                check_schema(spark, t.path(name), name)
    written = write_tables(spark, new_output_dir(spark, "snapshots", out),
                           {name: t.table(name) for name in names})
    stats = [written[name].agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids")).select(
        F.lit(name).alias("table"), "rows", "distinct_ids", "null_ids") for name in names]
    return reduce(DataFrame.unionByName, stats)


# Older column spelling -> canonical column, per table.
OLDER_SPELLING = {
    "jobs": {
        "employment_type": "job_type",
        "number_of_positions": "openings",
        "view_count": "views",
        "closed_at": "expires_at",
        "qualification_required": "requirements",
        "experience_required": "experience_min",
    },
    "companies": {
        "user_id": "owner_id",
        "company_name": "name",
        "website_url": "website",
        "company_size": "size",
        "headquarters_location": "location",
    },
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Map either spelling onto the canonical columns, in declared order and
    types; absent columns are NULL.  A single legacy ``experience_required``
    fills both experience bounds."""
    renames = {old: new for old, new in OLDER_SPELLING.get(table, {}).items()
               if old in df.columns and new not in df.columns}
    out = df.withColumnsRenamed(renames)
    if table == "jobs" and "experience_required" in renames and "experience_max" not in out.columns:
        out = out.withColumn("experience_max", F.col("experience_min"))
    return out.select(*[
        (F.col(name) if name in out.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in schemas.TABLES[table]])


def conform_schema(spark: SparkSession, jobs: DataFrame, companies: DataFrame,
                   out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write and return conformed (jobs, companies) from frames in either spelling."""
    written = write_tables(spark, new_output_dir(spark, "conformed", out), {
        "jobs": conform(jobs, "jobs"), "companies": conform(companies, "companies")})
    return written["jobs"], written["companies"]


def export_results(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write a result as JSON documents (one per row, NULL fields kept) or as a
    Parquet snapshot in a new folder (fails if the folder exists)."""
    if fmt == "json":
        df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")


def export_jobs(spark: SparkSession, source, out: str | None = None,
                fmt: str = "json") -> DataFrame:
    """Export the jobs table and return what was written: the JSON documents
    (one text row each) or the Parquet snapshot."""
    t = catalog(spark, source)
    path = new_output_dir(spark, "export_jobs", out)
    export_results(t.table("jobs"), path, fmt)
    if fmt == "json":
        return spark.read.text(path).withColumnRenamed("value", "document")
    return spark.read.parquet(path)
