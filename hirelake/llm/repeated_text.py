"""Removal of long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else.
That is what neighbours in a sorted list of all suffixes show, but most suffixes need not
be sorted:

1. Anchors.  Every string of ``length`` bytes has one anchor near its middle, chosen by its
   own bytes (the smallest hash in reach), so equal strings have equal anchors in equal
   places.  Neighbouring strings share anchors and form runs.  A run whose anchor's
   surroundings occur once in the corpus has no repeated string.
2. Whole runs.  If the text of a whole run occurs again, all its strings are repeated.
3. Suffixes.  What is left are runs at the edges of repeated passages.  Their suffixes, and
   those of one run of each text that could match them, are range-partitioned by their
   leading bytes at sampled splitters, sorted, and compared with their neighbours.  Equal
   strings never end up on two sides of a splitter.

Suffixes are compared by their first 8 bytes and a 64-bit hash of all ``length``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import written

#: Bytes of the shortest passage that is cut, unless a caller names another length.
LENGTH = 400
#: Strings looked at together; longer texts are taken in steps.
STEP = 1 << 20
#: Rows held back before they are passed on.
ROWS = 100_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_tables: dict[str, np.ndarray] = {}


class Block:
    """Hashes of all strings of ``length`` bytes in one stretch of bytes."""

    def __init__(self, raw: np.ndarray, length: int):
        if len(_tables.get("up", ())) <= len(raw):
            size = 1 << (len(raw) + 1).bit_length()
            _tables.update(up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 1 << 64), size))
        self.raw, self.length = raw, length
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[raw] * _tables["up"][:len(raw)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _tables["down"][start])

    def leading(self) -> np.ndarray:
        """The 8 bytes from every place on, the first one highest."""
        return np.lib.stride_tricks.as_strided(self.raw, (len(self.raw) - 7, 8), (1, 1)).copy().view(">u8")[:, 0]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last start of each run of strings, the hash of its anchor's
        surroundings, and the hash of its whole text."""
        # Bytes on both sides of an anchor that must repeat; the anchor is the best of ``reach`` places.
        around = self.length // 4
        reach = self.length - 2 * around + 1
        n = len(self.raw) - self.length + 1
        places = np.arange(n + reach - 1, dtype=np.uint64)
        grams = self.leading()[around:around + len(places)].astype(np.uint64)
        rated = (_mixed(grams) >> np.uint64(32) << np.uint64(32)) | places
        # The smallest of each ``reach`` neighbours: the end of one block, the start of the next.
        padded = np.full(-(-len(rated) // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:len(rated)] = rated
        blocks = padded.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
        behind = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1:reach - 1 + n]
        anchor = (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.append(first[1:] - 1, n - 1)
        at = anchor[first] + around
        whole = self.hashes(first, last + self.length) ^ _mixed((at - first).astype(np.uint64))
        return first, last, self.hashes(at - around, at + around), whole


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _blocks(text: str | None, length: int) -> Iterator[tuple[int, Block]]:
    raw = _bytes(text)
    for start in range(0, len(raw) - length + 1, STEP):
        yield start, Block(raw[start:start + STEP + length - 1], length)


def _find_runs(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    def frame(found: list) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("key", "first", "last", "around", "whole"), map(np.concatenate, zip(*found)))))

    for batch in batches:
        found, held = [], 0
        for key, text in zip(batch["key"].tolist(), batch["text"]):
            for start, block in _blocks(text, length):
                first, last, around, whole = block.runs()
                found.append((np.full(len(first), key), first + start, last + start, around.view(np.int64),
                              whole.view(np.int64)))
                held += len(first)
                if held > ROWS:
                    yield frame(found)
                    found, held = [], 0
        if found:
            yield frame(found)


def _list_suffixes(batches: Iterator[pd.DataFrame], length: int, splitters: np.ndarray) -> Iterator[pd.DataFrame]:
    """Leading bytes, hash and range of every string in the given runs of a text.  ``place`` is
    twice its first byte, plus 1 if it is asked for."""
    for batch in batches:
        for key, text, runs in zip(batch["key"].tolist(), batch["text"], batch["runs"]):
            spans = [(r["first"], r["last"], r["asked"]) for r in runs]
            for start, block in _blocks(text, length):
                here = [span for span in spans if start <= span[0] < start + STEP]
                if not here:
                    continue
                at = np.concatenate([np.arange(first - start, last - start + 1) for first, last, _ in here])
                asked = np.repeat([asked for *_, asked in here], [last - first + 1 for first, last, _ in here])
                lead, digest = block.leading()[at].astype(np.uint64).view(np.int64), block.hashes(at, at + length).view(np.int64)
                # Leading bytes so common that they fill several ranges are dealt over them by the
                # hash of the whole string, so equal strings always meet.
                low, high = np.searchsorted(splitters, lead, side="left"), np.searchsorted(splitters, lead, side="right")
                yield pd.DataFrame({"lead": lead, "digest": digest, "key": key, "place": 2 * (at + start) + asked,
                                    "range": (low + digest % (high - low + 1)).astype(np.int32)})


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted suffixes, those that equal a neighbour and are asked for."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch.assign(equal=False) if held is None else pd.concat([held, batch.assign(equal=False)])
        lead, digest, equal = rows["lead"].to_numpy(), rows["digest"].to_numpy(), rows["equal"].to_numpy(dtype=bool).copy()
        same = (lead[1:] == lead[:-1]) & (digest[1:] == digest[:-1])
        equal[1:] |= same
        equal[:-1] |= same
        rows = rows.assign(equal=equal)
        # The last one may equal the first of the next batch.
        held, done = rows.iloc[-1:], rows.iloc[:-1]
        yield _asked(done)
    if held is not None:
        yield _asked(held)


def _asked(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows[rows["equal"] & (rows["place"] % 2 == 1)]
    return pd.DataFrame({"key": rows["key"], "at": rows["place"] // 2})


SUFFIX = "lead long, digest long, key long, place long, range int"


def _repeated_suffixes(docs: DataFrame, runs: DataFrame, total: int, length: int,
                       sample: int = 100_000) -> DataFrame:
    """key and at of the asked suffixes, of ``total`` in ``runs``, that equal another one.

    Splitters are quantiles of the leading bytes of about ``sample`` suffixes, those of an
    even share of the texts.  Sampling texts first keeps the others from being read twice.
    Further columns of ``docs`` go along unused: a caller that joins the same columns by key
    then shares this shuffle of the texts.
    """
    def suffixes(docs: DataFrame, runs: DataFrame, splitters: np.ndarray) -> DataFrame:
        return (docs.join(runs, F.col("key") == F.col("k")).dropDuplicates(["key"]).select(*docs.columns, "runs")
                .mapInPandas(partial(_list_suffixes, length=length, splitters=splitters), SUFFIX))

    share = F.lit(max(1, total // sample))
    drawn = suffixes(docs.where(F.pmod("key", share) == 0), runs.where(F.pmod("k", share) == 0), np.zeros(0, dtype=np.int64))
    leads = np.sort(drawn.select("lead").toPandas()["lead"].to_numpy(dtype=np.int64))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * parts
    splitters = leads[np.arange(1, ranges) * len(leads) // ranges] if len(leads) else leads
    return (suffixes(docs, runs, splitters).repartition(parts, "range").drop("range")
            .sortWithinPartitions("lead", "digest").mapInPandas(_compare_neighbours, "key long, at long"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``spans`` (arrays of first byte and end, in any order, overlapping) of all repeated
    strings by ``key`` of ``docs`` (key, text, ...); no row for texts without any."""
    runs = written(docs.select("key", "text").where(F.octet_length("text") >= length)
                   .mapInPandas(partial(_find_runs, length=length), "key long, first long, last long, around long, whole long"), "runs")
    again = (runs.groupBy(F.col("around").alias("a"))
             .agg(F.count(F.lit(1)).alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
             .where("n > 1").drop("n"))
    candidates = written(runs.join(again, F.col("around") == F.col("a")).drop("a"), "candidates")
    mixed = candidates.where("not alike")
    one = F.min(F.struct("key", "first", "last"))
    texts = written(mixed.groupBy(F.col("around").alias("a"), F.col("whole").alias("w"))
                        .agg(F.count(F.lit(1)).alias("n"), one.alias("one")), "run-texts")
    copied = mixed.join(texts.where("n > 1"), (F.col("around") == F.col("a")) & (F.col("whole") == F.col("w")))
    to_sort = texts.groupBy(F.col("one.key").alias("k")).agg(F.collect_list(
        F.struct(F.col("one.first").alias("first"), F.col("one.last").alias("last"),
                 (F.col("n") == 1).alias("asked"))).alias("runs"))
    total = texts.agg(F.sum(F.col("one.last") - F.col("one.first") + 1)).first()[0] or 0
    span = lambda first, last: F.struct(F.col(first).alias("first"), (F.col(last) + length).alias("end"))
    spans = (candidates.where("alike").select("key", span("first", "last").alias("s"))
             .union(copied.select("key", span("first", "last").alias("s")))
             .union(_repeated_suffixes(docs, to_sort, total, length).select("key", span("at", "at").alias("s"))))
    return spans.groupBy(F.col("key").alias("k")).agg(F.collect_list("s").alias("spans"))


def merged(spans: list | np.ndarray | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in (spans if spans is not None else ())):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def _kept(raw: bytes, cuts: list[tuple[int, int]]) -> bytes:
    starts, ends = [0, *(end for _, end in cuts)], [*(first for first, _ in cuts), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(starts, ends))


def _with_spans(rows: DataFrame, key: Column, length: int) -> DataFrame:
    """``rows`` (text, ...) with the repeated ``spans`` of their texts.  Rows equal in
    id and text share a key: each of them is found repeated in the other."""
    keyed = rows.withColumn("key", key)
    return keyed.join(repeated_spans(keyed, length), F.col("key") == F.col("k"), "left")


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, the SHA-256 of the bytes left and those bytes
    (``kept``) of every row.  Null texts count as empty; texts under ``length`` bytes lose nothing."""
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw, cuts = (text or "").encode(), merged(spans)
                kept = _kept(raw, cuts)
                out.append((len(raw), len(raw) - len(kept), len(cuts), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).assign(
                doc_id=batch["doc_id"].astype("Int64"))

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return _with_spans(rows, F.xxhash64("doc_id", "text"), length).select("doc_id", "text", "spans").mapInPandas(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with strings of ``length`` bytes that repeat cut out of ``text``, and ``n_chars``, if there is one,
    counted anew.  A character that is only partly repeated stays whole."""
    def cut(text: str | None, spans: list | None) -> str | None:
        if spans is None or text is None:
            return text
        raw, inside = text.encode(), []
        for first, end in merged(spans):
            while first < end and raw[first] & 0xC0 == 0x80:
                first += 1
            while end < len(raw) and end > first and raw[end] & 0xC0 == 0x80:
                end -= 1
            inside.append((first, end))
        return _kept(raw, inside).decode()

    @F.pandas_udf("string")
    def left(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t, s) for t, s in zip(text, spans)], dtype=object)

    # Every column that goes in is used at the end, so that both joins share one shuffle of the texts.
    own = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c not in ("text", "n_chars")}
    rows = docs.select(*[F.col(c).alias(k) for c, k in own.items()], "text")
    done = _with_spans(rows, F.xxhash64(own["doc_id"], "text"), length).withColumn(
        "left", F.when(F.col("spans").isNull(), F.col("text")).otherwise(left("text", "spans")))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    return done.select(*[new[c].alias(c) if c in new else F.col(own[c]).alias(c) for c in docs.columns])
