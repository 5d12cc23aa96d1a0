"""Status histograms as ``map<string,bigint>`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per ``key`` with ``name`` mapping each ``value`` to its count.

    Counts are aggregated per (key, value) first, so the map build per key
    only sees one row per distinct value.  A NULL value is keyed 'null'.
    """
    label = F.coalesce(F.col(value), F.lit("null"))
    counts = df.groupBy(key, label.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_v", "_c"))).alias(name))


def empty_count_map():
    return F.create_map().cast("map<string,bigint>")
