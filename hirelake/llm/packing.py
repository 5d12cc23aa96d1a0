"""Packing documents into token sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
lengths).  What a piece needs of each depends on its length alone, so the placement is
planned on the counts of pieces by length - at most one number for each length - and is
the same as placing every piece in turn, longest first: a piece goes to the open sequence
that has room in every respect and the smallest weighted residual afterwards.  Each piece
then looks its place up by length and by its rank among the pieces of that length.
Token ids stay with their piece: a sequence is its pieces' ids in the order of ``offset``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm import tokenizing
from hirelake.llm.common import running_totals, written

PIECES = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  ``weights`` rate the residuals of tokens, documents and
    attention cost, each as a share of its capacity, in choosing a sequence."""
    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)


def cut_documents(docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int = 0) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut into ``max_tokens``
    where longer; then the first piece is the shorter one.  ``ids`` holds each id in 4 bytes,
    the lowest first.  ``tokenizer`` is a file of token
    ranks.  A null text counts as empty."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, end = tokenizing.load(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = tokenizing.encode(encoding, text or "") + end
                n = len(ids) // 4
                start, upto = 0, (n - 1) % max_tokens + 1
                for piece in range(-(-n // max_tokens)):
                    out.append((doc_id, piece, start, upto - start, ids[4 * start:4 * upto]))
                    start, upto = upto, upto + max_tokens
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Placements as rows (length, first rank, pieces in each sequence, first sequence,
    offset): pieces of that length from that rank on fill neighbouring sequences."""
    most = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
    weights = np.array(capacity.weights) / most
    # Open sequences that are alike form one entry: residuals, first number, how many.
    room, first, many = np.zeros((0, 3), dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    placed, sequences, lengths = [], 0, sorted(counts, reverse=True)
    for length in lengths:
        need, left, rank = np.array([length, 1, length * length], dtype=np.int64), counts[length], 0
        if (need > most).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        fits = (room >= need).all(axis=1)
        # The order of entries by residual stays the same while pieces of one length come.
        added = []
        while left:
            if fits.any():
                at = np.flatnonzero(fits)
                k = at[np.argmin((room[at] - need) @ weights)]
                n, inside = min(left, int(many[k])), 1
                start, after = int(first[k]), room[k] - need
                offset = capacity.tokens - int(room[k, 0])
                first[k] += n
                many[k] -= n
                fits[k] = many[k] > 0
            else:
                inside = min(left, int((most // need).min()))
                n, start, after, offset = left // inside, sequences, most - inside * need, 0
                sequences += n
            placed.append((length, rank, inside, start, offset))
            rank, left = rank + n * inside, left - n * inside
            room = np.vstack([room, after])
            first, many = np.append(first, start), np.append(many, n)
            fits = np.append(fits, (after >= need).all())
        useful = (many > 0) & (room[:, 0] > 0) & (room[:, 1] > 0)
        room, first, many = room[useful], first[useful], many[useful]
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces``, ids included, with sequence_id and offset.  Lengths must be 1 to ``capacity.tokens``.
    Repeated rows are packed one by one; an empty table gives an empty result."""
    columns = pieces.columns
    pieces = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    # At most one row for each possible length.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        # Ranks fit in 48 bits, lengths in the rest.
        key = (table[:, 0] << 48) + table[:, 1]
        row = table[np.searchsorted(key, (length << 48) + rank, side="right") - 1]
        ahead = rank - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + ahead // row[:, 2],
                             "offset": row[:, 4] + ahead % row[:, 2] * length})

    # The ids stay behind while pieces are ranked, and are moved once, to their places.
    ranked = running_totals(
        pieces.select(F.col("_piece").alias("_placed"), "doc_id", "piece", "length", F.crc32("ids").alias("_crc")),
        [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece"), F.col("_crc"), F.col("_placed")],
        {"_rank": F.lit(1)}, ["length"])
    places = ranked.select("_placed", place("length", F.col("_rank").cast("long")).alias("_at"))
    return (pieces.join(places, F.col("_piece") == F.col("_placed"))
            .select(*columns, "_at.sequence_id", "_at.offset"))
