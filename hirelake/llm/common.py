"""Helpers shared by the corpus operators: word counts, running totals over a
range-partitioned order, and shared-storage checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.outputs import materialize
from hirelake.session import new_output_dir

# White space that separates words: ASCII blanks only.
BLANKS = " \t\n\x0b\f\r"


def blank_split(text: Column) -> Column:
    """A text cut at every single blank, so neighbouring blanks leave empty strings; a
    null text is one empty string.  Cutting at one fixed character is much faster than
    cutting at a pattern, and n blanks always give n + 1 parts."""
    flat = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    other = flat
    for blank in "\t\x0b\f\r":
        other = F.replace(other, F.lit(blank), F.lit(" "))
    return F.split(F.when(flat.rlike(r"[\t\x0B\f\r]"), other).otherwise(flat), " ", -1)


def words_of(text: Column) -> Column:
    """The words of a text (runs of characters other than blanks), in order."""
    return F.array_remove(blank_split(text), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def byte_length(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as a compressed table in the shared work folder.  Long tables of
    numbers take a fraction of a checkpoint's space, and readers skip columns."""
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(df: DataFrame, order: Sequence[Column], totals: dict[str, Column],
                   group: Sequence[str] = ()) -> DataFrame:
    """Add, for each name in ``totals``, the sum of that column over all rows of the
    same ``group`` that come earlier in ``order`` (0 for the first).

    ``order`` must end in a unique key.  A range shuffle on (group, order) spreads
    even one hot group over all partitions; the tagged rows are checkpointed once,
    each partition sums its own rows, and the per-partition sums (one row for each
    partition and group in it) supply what came before.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    values = {f"_v_{name}": value for name, value in totals.items()}
    tagged = materialize(df.withColumns(values).repartitionByRange(*keys)
                         .withColumn("_part", F.spark_partition_id()), "totals")
    earlier = (Window.partitionBy(*group).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    alias = {g: f"_g{i}" for i, g in enumerate(group)}
    parts = (tagged.groupBy("_part", *group).agg(*[F.sum(v).alias(v) for v in values])
             .select(F.col("_part").alias("_opart"),
                     *[F.col(g).alias(a) for g, a in alias.items()],
                     *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_o{v}")
                       for v in values]))
    same = tagged["_part"] == parts["_opart"]
    for g, a in alias.items():
        same = same & tagged[g].eqNullSafe(parts[a])
    within = (Window.partitionBy("_part", *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumns({
        f"_l{v}": F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    return (local.join(parts, same)
            .withColumns({name: F.col(f"_l_v_{name}") + F.col(f"_o_v_{name}") for name in totals})
            .drop("_part", "_opart", *alias.values(), *values,
                  *[f"_l{v}" for v in values], *[f"_o{v}" for v in values]))
