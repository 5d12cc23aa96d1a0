"""Sharding by sampled splitters: shards of near-equal bytes, each one range of keys.

A document's key is the hash of its text followed by the hash of its id, so equal texts
lie side by side and a large group of them can still be cut.  Keys are sampled with a
chance proportional to size; quantiles of the sample cut the key space into many ranges
that are summed in parallel.  Ranges with too many rows or bytes (a great many empty texts weigh little,
so few of them are sampled) are first subdivided by samples of their own.  Ranges that hold a shard boundary are subdivided at the
exact byte.  Whole documents move to their range, once, and from there to their shard.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import byte_length, written
from hirelake.plans.outputs import materialize

# The low bits of a key tell copies of one text apart.
TIE_BITS = 24


def _sampled_splitters(rows: DataFrame, total: int, ranges: int, per_range: int) -> np.ndarray:
    """Range boundaries: quantiles of about ``ranges * per_range`` sampled keys.  A row of
    size s is drawn with chance s * draws / total, decided by a hash, so reruns agree."""
    chance = F.col("size") * (ranges * per_range / max(total, 1))
    drawn = (F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 30)) / F.lit(1 << 30)) < chance
    keys = np.sort(np.array([r.key for r in rows.where(drawn).select("key").collect()], dtype=np.int64))
    if not len(keys):
        return keys
    return np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges])


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype("int32"))
    return place


def _subdivided(rows: DataFrame, splitters: np.ndarray, most_rows: int, most_bytes: int, per_range: int) -> np.ndarray:
    """``splitters`` with further ones inside every range that holds more than it should.  Rows
    are drawn there with chances by size and by number alike."""
    held = rows.select(_range_of(splitters)("key").alias("range"), "size", "key", "doc_id")
    full = held.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).where(
        (F.col("rows") > most_rows) | (F.col("bytes") > most_bytes))
    parts = F.ceil(F.greatest(F.col("rows") / most_rows, F.col("bytes") / most_bytes)) + 1
    # One row for each overfull range.
    full = F.broadcast(full.select(F.col("range").alias("_range"), "rows", "bytes", parts.alias("parts")))
    chance = F.col("parts") * per_range * (F.col("size") / F.col("bytes") + 1 / F.col("rows")) / 2
    drawn = held.join(full, F.col("range") == F.col("_range")).where(
        F.pmod(F.xxhash64("doc_id", "key", F.lit("part")), F.lit(1 << 30)) / F.lit(1 << 30) < chance)
    added = [splitters]
    for _, sample in drawn.select("range", "key", "parts").toPandas().groupby("range"):
        keys, parts = np.sort(sample["key"].to_numpy(dtype=np.int64)), int(sample["parts"].iloc[0])
        added.append(keys[(np.arange(1, parts) * len(keys)) // parts])
    return np.unique(np.concatenate(added))


def shard_by_bytes(docs: DataFrame, shards: int = 24, rows_per_range: int = 500_000, bytes_per_range: int = 1 << 30,
                   samples_per_range: int = 32, slack: float = 0.02) -> DataFrame:
    """``docs``, all columns included, with ``shard`` (0 to shards - 1) and ``slot`` (gapless
    from 0 within the shard).

    A document's size is the UTF-8 bytes of the text plus 8.  Shards differ by about one document at
    most.  A group of equal texts of up to ``slack`` of a shard stays whole; larger groups
    are cut where balance asks for it.  Null texts count as empty.  Repeated rows are
    placed one by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    group = F.shiftleft(F.shiftright(F.xxhash64(text), TIE_BITS), TIE_BITS)
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", (byte_length(F.col("text")) + 8).alias("size"),
                        group.bitwiseOR(F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS))).alias("key"))
    rows = materialize(keyed.select("doc_id", "size", "key"), "shard-keys")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(8 * shards, -(-count // rows_per_range), -(-total // bytes_per_range))
    splitters = _sampled_splitters(rows, total, ranges, samples_per_range)
    splitters = _subdivided(rows, splitters, 2 * rows_per_range, 2 * bytes_per_range, samples_per_range)
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "size", F.crc32("row.text"))
    ranged = written(
        keyed.withColumn("range", _range_of(splitters)("key"))
        .withColumn("b", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.row_number().over(inside)).drop("doc_id"), "shard-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    starts = F.broadcast(
        ranged.groupBy("range").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"))
        .select(F.col("range").alias("_range"), F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("b0"),
                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0")))
    placed = (ranged.join(starts, F.col("range") == F.col("_range"))
              .select("row", "size", "key", (F.col("b0") + F.col("b") - F.col("size")).alias("at"),
                      (F.col("n0") + F.col("n") - 1).alias("rank")))

    cuts = F.array(*[F.lit(i) for i in _boundaries(placed, total, shards, slack)])
    sharded = placed.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("at"))))
    # One row for each shard.
    first = F.broadcast(sharded.groupBy(F.col("shard").alias("_shard")).agg(F.min("rank").alias("_first")))
    return sharded.join(first, F.col("shard") == F.col("_shard")).select(
        "row.*", "shard", (F.col("rank") - F.col("_first")).alias("slot"))


def _boundaries(placed: DataFrame, total: int, shards: int, slack: float) -> list[int]:
    """Byte positions where shards 1, 2, ... begin: the document edge next to each equal
    share or, if its group of equal texts is small, the group's edge."""
    ideal = [total * k // shards for k in range(1, shards)]
    inside = reduce(lambda a, b: a | b, [(F.col("at") < q) & (F.col("at") + F.col("size") >= q) for q in ideal],
                    F.lit(False))
    group = F.shiftright("key", TIE_BITS)
    # At most one row, and one group, for each boundary.
    cut = placed.where(inside).select("at", "size", group.alias("g")).collect()
    spans = {r.g: (r.a, r.b) for r in placed.where(group.isin([r.g for r in cut])).groupBy(group.alias("g"))
             .agg(F.min("at").alias("a"), F.max(F.col("at") + F.col("size")).alias("b")).collect()} if cut else {}
    edges = []
    for q in ideal:
        row = next((r for r in cut if r["at"] < q <= r["at"] + r["size"]), None)
        if row is None:
            edges.append(q)
            continue
        a, b = spans[row.g]
        if b - a > slack * total / shards:
            a, b = row["at"], row["at"] + row["size"]
        edges.append(a if q - a < b - q else b)
    return edges
