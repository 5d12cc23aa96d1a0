"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected copies are its
source's target over its source's size.  These are summed up within the source, one
random offset is added, and a document is emitted once for each whole number its
stretch crosses.  Documents are taken in order of size, so the words taken from a
source differ from its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import running_totals

# Expected copies are counted in whole parts of this size, so sums are exact.
UNIT = 1 << 32


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size), one row for each source.

    Sources in code point order, null last, get ``weights`` in turn and share the sum of
    all sizes by weight.  No target exceeds ``max_repeats`` times its source's size; what
    is cut off is shared by weight among the rest, until none is above.

    With limits l and weights w, the result is min(l, x * w) for one level x.  Taking
    sources by rising l / w, x is the highest of the levels that arise when those before
    are at their limits.  The windows run over one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                                 F.pmod(place, F.lit(len(weights)))))
                .withColumn("most", F.col("source_size") * float(max_repeats)))
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    onward = rising.rowsBetween(0, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    return level.select("source", "source_size", F.least(
        "most", F.max("level").over(every) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
        seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target and ``copies`` of every document, plus
    the columns of ``docs`` named ``_key...``.

    Reruns agree, as the offset comes from ``seed`` and the source.  A null source is a
    source of its own; texts without words have size 0.  Repeated rows count as
    documents of their own.  An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.startswith("_key")]
    sized = docs.select("doc_id", "source", *kept, size.alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    joined = sized.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.coalesce(F.least(
        F.round(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) * UNIT),
        F.lit(float(max_repeats * UNIT))), F.lit(0.0)).cast("decimal(20,0)")
    order = [F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), *map(F.col, kept)]
    summed = running_totals(joined.withColumn("_expected", expected), order,
                            {"_before": F.col("_expected")}, ["source"])
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT)) + F.col("_before")
    # A long is enough for the whole numbers crossed; the sums themselves are decimals.
    crossed = [F.floor(x / F.lit(UNIT)) for x in (start, start + F.col("_expected"))]
    return summed.select("doc_id", "source", *kept, "size", "source_size", "target",
                         (crossed[1] - crossed[0]).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, size: Column, weights: Sequence[int] = (1, 2, 3),
                     max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, so some are left
    out.  Rows equal in id and text share their copies out evenly."""
    key = F.xxhash64("doc_id", "text")
    mixed = mix(docs.select("doc_id", "source", "text", key.alias("_key")), size, weights, max_repeats, seed)
    copies = (mixed.groupBy(F.col("_key").alias("_mixed"))
              .agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_alike")).where("_copies > 0"))
    rows = docs.select(F.struct("*").alias("_row"), key.alias("_key")).join(copies, F.col("_key") == F.col("_mixed"))
    # Almost every key has one row, so these windows are tiny.
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    own = F.floor((F.col("_copies") + F.col("_alike") - place) / F.col("_alike")).cast("int")
    return (rows.withColumn("_own", own).where("_own > 0")
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_own")))).select("_row.*"))
