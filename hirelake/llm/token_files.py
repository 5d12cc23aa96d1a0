"""Token ids of a corpus in files that give any token without decoding others.

Ids are stored in segments of directly addressable codes.  The lowest 8 bits of every id form
the first level; a bitmap marks the ids that go on, and the next 8 bits of only those form the
next level.  How many marked ids come before a place is its rank, which is also where the id
goes on.  A directory holds the rank of every 64th place, so a token costs one look per level.

A corpus is a folder of Parquet tables.  ``segments`` holds whole documents in ascending order
of doc_id; ``parts`` says how many tokens come before each part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm import tokenizing

#: Ids in a segment, unless one document alone has more.
SEGMENT = 1 << 20
SEGMENTS = "part int, start long, n_tokens long, doc_ids array<long>, sizes array<long>, codes binary"


class TokenCodes:
    """Unsigned 32-bit numbers in up to four levels of bytes.

    ``raw`` holds the length of each level (four 8-byte numbers), then level by level its
    bytes, its bitmap in 8-byte words and the rank of each word's first bit (4 bytes)."""

    def __init__(self, raw: bytes):
        self.levels, at = [], 32
        for n in np.frombuffer(raw, "<u8", 4).tolist():
            words = -(-n // 64)
            self.levels.append((np.frombuffer(raw, "u1", n, at), np.frombuffer(raw, "<u8", words, at + n),
                                np.frombuffer(raw, "<u4", words, at + n + 8 * words)))
            at += n + 12 * words

    @staticmethod
    def pack(numbers: np.ndarray) -> bytes:
        rest, counts, parts = numbers.astype("<u4"), [], []
        for _ in range(4):
            goes_on = rest > 255
            bits = np.zeros(-(-len(rest) // 64) * 64, dtype=bool)
            bits[:len(rest)] = goes_on
            words = np.packbits(bits, bitorder="little").view("<u8")
            held = np.bitwise_count(words).astype(np.int64)
            parts += [rest.astype("u1").tobytes(), words.tobytes(), (np.cumsum(held) - held).astype("<u4").tobytes()]
            counts.append(len(rest))
            rest = rest[goes_on] >> 8
        return np.array(counts, dtype="<u8").tobytes() + b"".join(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``, in any order."""
        out = np.zeros(len(places), dtype="<u4")
        going, at = np.arange(len(places)), np.asarray(places, dtype=np.int64)
        for level, (chunks, words, ranks) in enumerate(self.levels):
            out[going] |= chunks[at].astype("<u4") << np.uint32(8 * level)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            more = np.flatnonzero(word >> bit & np.uint64(1))
            if not len(more):
                break
            before = word[more] & ((np.uint64(1) << bit[more]) - np.uint64(1))
            going, at = going[more], ranks[at[more] >> 6].astype(np.int64) + np.bitwise_count(before)
        return out


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all ``docs`` (doc_id, text), with ``end_id`` after each, to a new ``folder``.

    ``tokenizer`` is a file of token ranks.  Documents follow in ascending order of doc_id, null
    last and rows with the same id in order of their texts' hashes.  A null text counts as empty.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, end = tokenizing.load(tokenizer), int(end_id).to_bytes(4, "little")
        doc_ids, held, size, start, part = [], [], 0, 0, 0

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            return pd.DataFrame({"part": [part], "start": [start], "n_tokens": [len(ids)], "doc_ids": [doc_ids],
                                 "sizes": [[len(h) // 4 for h in held]], "codes": [TokenCodes.pack(ids)]})

        for batch in batches:
            for doc_id, text, part in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["part"].tolist()):
                ids = tokenizing.encode(encoding, text or "") + end
                if held and size + len(ids) // 4 > SEGMENT:
                    yield segment()
                    doc_ids, held, size, start = [], [], 0, start + size
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                held.append(ids)
                size += len(ids) // 4
        if held:
            yield segment()

    spark = docs.sparkSession
    order = [F.col("doc_id").asc_nulls_last(), F.col("hash").asc()]
    # The last key lets a large group of equal rows be cut.
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("hash"),
                           F.monotonically_increasing_id().alias("row"))
               .repartitionByRange(*order, "row").sortWithinPartitions(*order)
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    ordered.mapInPandas(encode, SEGMENTS).write.parquet(f"{folder}/segments")
    # One row for each part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
     .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
     .write.parquet(f"{folder}/parts"))


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """All segments, with ``start`` counted from the corpus's first token."""
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    return (spark.read.parquet(f"{folder}/segments").join(parts, "part")
            .withColumn("start", F.col("start") + F.col("part_start")).drop("part", "part_start"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens before it), n_tokens and ids (4 bytes each, the lowest first) of
    every document."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, sizes, codes in zip(batch["start"], batch["doc_ids"], batch["sizes"], batch["codes"]):
                held, ends = TokenCodes(codes), np.cumsum(sizes)
                ids = held[np.arange(len(held))].tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(doc_ids, dtype="Int64"), "start": start + ends - sizes, "n_tokens": sizes,
                    "ids": [ids[4 * (end - n):4 * end] for n, end in zip(sizes.tolist(), ends.tolist())]})

    return _segments(spark, folder).select("start", "doc_ids", "sizes", "codes").mapInPandas(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def tokens_at(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """place and id of the tokens at the distinct ``places`` (place, counted from the corpus's
    first token); places outside the corpus are left out."""
    blocks = lambda first, last: F.explode(F.sequence(F.floor(first / SEGMENT), F.floor(last / SEGMENT)))
    segments = _segments(spark, folder).select(
        "start", "codes", blocks(F.col("start"), F.col("start") + F.col("n_tokens") - 1).alias("block"))
    # Distinct places, so a block never holds more than its own length.
    asked = places.select(F.col("place").cast("long")).where("place >= 0").distinct().withColumn(
        "block", F.floor(F.col("place") / SEGMENT))

    def look_up(asked: pd.DataFrame, segments: pd.DataFrame) -> pd.DataFrame:
        places, found = np.sort(asked["place"].to_numpy(dtype=np.int64)), [pd.DataFrame({"place": [], "id": []})]
        for start, codes in zip(segments["start"], segments["codes"]):
            held = TokenCodes(codes)
            inside = places[np.searchsorted(places, start):np.searchsorted(places, start + len(held))]
            found.append(pd.DataFrame({"place": inside, "id": held[inside - start]}))
        return pd.concat(found).astype("int64")

    return asked.groupBy("block").cogroup(segments.groupBy("block")).applyInPandas(look_up, "place long, id long")
