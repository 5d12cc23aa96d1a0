"""Table catalogue: typed scans of the snapshot tables (one Parquet file each).

A catalogue is rooted at a folder (``<root>/<table>.parquet``), reads a
relational database over JDBC (the driver jar supplied by the user), or is
built from DataFrames, which lets callers run any job over tables they
derived themselves.  Scans apply the declared schema, so Catalyst prunes
columns and pushes filters into the Parquet reader (or the database).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources import schemas


class Catalog:
    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, jdbc: dict | None = None):
        """``jdbc``: ``{"url": ..., <reader options>, "partitions": {table: (column,
        lower, upper, n)}}`` to read tables from a database in parallel ranges."""
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.frames = dict(frames or {})
        self.jdbc = dict(jdbc) if jdbc else None

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} is not in this catalogue")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.jdbc is not None:
            return self._jdbc_table(name)
        reader = self.spark.read
        if name in schemas.TABLES:
            reader = reader.schema(schemas.ddl(name))
        return reader.parquet(self.path(name))

    def _jdbc_table(self, name: str) -> DataFrame:
        options = {k: v for k, v in self.jdbc.items() if k != "partitions"}
        reader = self.spark.read.format("jdbc").option("dbtable", name)
        for key, value in options.items():
            reader = reader.option(key, value)
        ranges = self.jdbc.get("partitions", {}).get(name)
        if ranges:
            column, lower, upper, n = ranges
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", n))
        df = reader.load()
        if name in schemas.TABLES:
            df = df.select(*[F.col(c).cast(kind).alias(c) for c, kind in schemas.TABLES[name]])
        return df

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        """A catalogue where the given tables replace (or add to) this one's."""
        merged = dict(self.frames)
        merged.update(frames)
        return Catalog(self.spark, self.root, merged, self.jdbc)


def catalog(spark: SparkSession, source) -> Catalog:
    """Accept a folder path or a ready catalogue."""
    if isinstance(source, Catalog):
        return source
    if isinstance(source, dict):
        return Catalog(spark, None, source)
    return Catalog(spark, str(source))
