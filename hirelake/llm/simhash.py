"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link if they differ in at most ``max_bits`` of 64 bits.  Such a pair shares
at least 8 - max_bits of its 8 bytes in place.  The index lists fingerprints by the bytes
they hold at every choice of that many positions, so a pair meets in a list exactly when
its tally of shared positional bytes reaches the guaranteed minimum, and no tally has to
be kept for pairs that stay below it.  The pairs that meet are then verified bit by bit.

A list holds distinct fingerprints that differ in ``max_bits`` bytes only, at most 65,536
of them; within it, links are found by trying every allowed change of bits instead of
every pair, and only enough links to connect the list are passed on.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.components import connected_components
from hirelake.plans.outputs import materialize

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.
    A-Z are lower-cased; a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = (map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle
             else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _byte_masks(max_bits: int) -> list[int]:
    """Signed masks that keep each choice of 8 - max_bits of the 8 bytes."""
    masks = []
    for places in combinations(range(8), 8 - max_bits):
        mask = sum(0xFF << (8 * p) for p in places)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _links_in_list(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one list, the smallest it is connected to within it."""
    prints = np.sort(np.asarray(prints, dtype=np.int64))
    varying = int(np.bitwise_or.reduce(prints ^ prints[0])) & ((1 << 64) - 1)
    bits = [np.uint64(1 << b) for b in range(64) if varying >> b & 1]
    least = np.arange(len(prints))
    ends = []
    for changed in range(1, max_bits + 1):
        for chosen in combinations(bits, changed):
            other = prints ^ np.bitwise_or.reduce(np.array(chosen, dtype=np.uint64)).astype(np.int64)
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            here = np.flatnonzero(prints[at] == other)
            ends.append(np.stack([here, at[here]]))
    a, b = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), dtype=np.int64)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        least = least[least]
        if (least == before).all():
            return np.stack([prints, prints[least]])


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``print`` within reach."""
    masks = F.array(*[F.lit(m) for m in _byte_masks(max_bits)])
    lists = (prints.select("print", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("print")))))
             .groupBy("pos", "col").agg(F.collect_list("print").alias("p")).where(F.size("p") > 1))

    @F.pandas_udf("array<struct<u: long, v: long>>")
    def connect(lists: pd.Series) -> pd.Series:
        def links(prints: np.ndarray) -> list[dict]:
            own, least = _links_in_list(prints, max_bits)
            moved = own != least
            return [{"u": u, "v": v} for u, v in zip(own[moved].tolist(), least[moved].tolist())]
        return lists.map(links)

    # Most lists hold a single pair, which needs no search.
    pair = F.array(F.struct(F.get("p", F.lit(0)).alias("u"), F.get("p", F.lit(1)).alias("v")))
    near = F.bit_count(F.get("p", F.lit(0)).bitwiseXOR(F.get("p", F.lit(1)))) <= max_bits
    pairs = lists.where(F.size("p") == 2).where(near).select(F.inline(pair))
    more = lists.where(F.size("p") > 2).select(F.inline(connect("p")))
    return pairs.union(more)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, ``text_hash`` (of the text), ``print`` (signed 64-bit) and ``component_id``,
    the smallest doc_id reachable over links, for every row.

    Null texts count as empty; texts without words have fingerprint 0 and link like any
    other.  Rows without a doc_id link too but never name a component, unless all rows of
    it lack one: then it is null.  Repeated rows fall into one component.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")

    @F.pandas_udf("long")
    def prints_of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: fingerprint(t, shingle), na_action=None).astype("int64")

    printed = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                      prints_of("text").alias("print")), "prints")
    prints = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    roots = connected_components(linked_prints(prints, max_bits))
    rooted = materialize(prints.join(roots, F.col("print") == F.col("u"), "left").select(
        F.col("print").alias("p"), "first", F.coalesce("root", "print").alias("root")), "roots")
    names = rooted.groupBy(F.col("root").alias("r")).agg(F.min("first").alias("component_id"))
    named = rooted.join(names, F.col("root") == F.col("r")).select("p", "component_id")
    return printed.join(named, F.col("print") == F.col("p")).drop("p")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id.
    Rows equal in id and text count as one; components without ids keep one text."""
    found = near_duplicates(docs, shingle, max_bits)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    name = F.when(F.col("component_id").isNull(), F.col("print"))
    kept = found.groupBy("component_id", name.alias("n")).agg(F.min(first).alias("k")).select(
        F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash"))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    chosen = rows.join(kept, same, "left_semi")
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").limit(1)
    if repeated.count():
        chosen = chosen.dropDuplicates(["doc_id", "text_hash"])
    return chosen.select("_row.*")
