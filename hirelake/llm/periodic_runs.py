"""Stretches of a text that repeat themselves with a period, found while words are appended.

Every completed block of 2^k words, at a multiple of its length, is a catcher: it watches for
its words to come again 2^(k+1) - 1 to 2^(k+2) - 2 words later.  Any square (a stretch
followed by itself) of such a period has a whole block in its first half, so one catcher or
another sees it.  Each appended word ends one window for every k, which is compared with
the two blocks it may repeat.  A hit is extended to both sides; what still touches the end is
carried on with the next words.  Squares with the same ends are one run, with the smallest of
their periods.

Windows are compared by sums of hashed words, and every run found is then checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words appended at a time, which bounds the working memory of long texts.
PORTION = 1 << 16
RUNS = "array<struct<start: long, length: long, period: long>>"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)


class SquareCatcher:
    """The runs of a sequence of numbers that grows at its end: maximal stretches of at least
    ``min_length`` entries and two periods, of up to ``max_period`` entries each."""

    def __init__(self, min_length: int = 12, max_period: int = 1 << 62):
        self.min_length, self.max_period = min_length, max_period
        self.words = np.zeros(0, dtype=np.int64)
        # sums[i] adds up the first i words, each times its own power of the base.
        self.sums, self.powers = np.zeros(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)
        # Rows of start, end and period.
        self.open = self.closed = np.zeros((3, 0), dtype=np.int64)

    def _agreeing(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (before it, if ``back``), up to ``most``, equal those a period later."""
        count = np.zeros_like(at)
        shift, step = self.powers[period], 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            tried = np.minimum(count + step, most)
            low, high = (at - tried, at) if back else (at, at + tried)
            same = ((self.sums[high] - self.sums[low]) * shift
                    == self.sums[high + period] - self.sums[low + period])
            count = np.where(same & (count + step <= most), tried, count)
        return count

    def _hits(self, before: int) -> np.ndarray:
        """Block starts and periods where a window that ended after ``before`` repeats a block."""
        size, hits = 1, [np.zeros((2, 0), dtype=np.int64)]
        while 3 * size - 1 <= len(self.words) and 2 * size - 1 <= self.max_period:
            window = np.arange(max(2 * size - 1, before - size + 1), len(self.words) - size + 1)
            ends = self.sums[window + size] - self.sums[window]
            block = (window - (2 * size - 1)) // size * size
            for start in (block, block - size):
                start = np.maximum(start, 0)
                period = window - start
                same = (self.sums[start + size] - self.sums[start]) * self.powers[period] == ends
                at = np.flatnonzero(same & (period < 4 * size - 1))
                if len(at):
                    # Neighbouring blocks with the same period belong to one stretch.
                    order = at[np.lexsort((start[at], period[at]))]
                    start, period = start[order], period[order]
                    first = np.append(True, (np.diff(period) != 0) | (np.diff(start) != size))
                    hits.append(np.stack([start[first], period[first]]))
            size *= 2
        return np.concatenate(hits, axis=1)

    def append(self, words: np.ndarray) -> None:
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        n = len(self.words)
        if n >= len(self.powers):
            self.powers = np.full(2 * n + 1, _BASE)
            self.powers[0] = 1
            np.multiply.accumulate(self.powers, out=self.powers)
        mixed = (words.astype(np.uint64) + np.uint64(1)) * _ODD
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
        sums = np.cumsum(mixed * self.powers[before:n]) + self.sums[-1]
        self.sums = np.concatenate([self.sums, sums])

        start, end, period = self.open
        end = end + self._agreeing(end - period, period, n - end)
        at, every = self._hits(before)
        found = np.stack([at - self._agreeing(at, every, at, back=True),
                          at + every + self._agreeing(at, every, n - at - every), every])
        found = np.unique(np.concatenate([np.stack([start, end, period]), found], axis=1), axis=1)
        start, end, period = found
        ended = end < n
        whole = end - start >= np.maximum(self.min_length, 2 * period)
        self.closed = np.concatenate([self.closed, found[:, ended & whole]], axis=1)
        self.open = found[:, ~ended]
        # Of stretches from one start to the end, those that repeat a shorter period say nothing new.
        start, end, period = self.open
        first = np.flatnonzero(np.diff(start, prepend=-1))
        many = np.diff(first, append=len(start))
        sure = [k > 1 and self._repeats(*self.open[:, i]) for i, k in zip(first, many)]
        least = np.repeat(np.where(sure, period[first], n), many)
        self.open = self.open[:, (period <= least) | (end - start < period + least)]

    def _repeats(self, start: int, end: int, period: int) -> bool:
        return bool((self.words[start:end - period] == self.words[start + period:end]).all())

    def _exactly(self, period: int) -> np.ndarray:
        """All stretches of one period, by comparing every word."""
        same = np.concatenate([[False], self.words[period:] == self.words[:-period], [False]])
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        return np.stack([start, end + period, np.full(len(start), period)])

    def runs(self) -> np.ndarray:
        """Rows of start, length and smallest period, by start, then period."""
        found = np.concatenate([self.closed, self.open], axis=1)
        wrong = {run[2] for run in found.T.tolist() if not self._repeats(*run)}
        if wrong:
            found = np.concatenate([found[:, ~np.isin(found[2], list(wrong))], *map(self._exactly, wrong)], axis=1)
        start, end, period = found[:, np.lexsort((found[2], found[1], found[0]))]
        keep = end - start >= np.maximum(self.min_length, 2 * period)
        start, end, period = start[keep], end[keep], period[keep]
        smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
        start, length, period = start[smallest], (end - start)[smallest], period[smallest]
        order = np.lexsort((period, start))
        return np.stack([start, length, period], axis=1)[order]


def runs_of(texts: list[list[bytes]], min_length: int = 12) -> list[np.ndarray]:
    """The runs of each of several lists of words.  The lists are appended to one sequence, with
    a number of its own after each, which no run can hold."""
    sizes = np.array([len(words) + 1 for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    catcher = SquareCatcher(min_length, int(sizes.max(initial=0)) // 2)
    number: dict[bytes, int] = {}
    for words, end in zip(texts, ends.tolist()):
        # Any place that holds a word may stand for it.
        number.update(zip(words, range(end - len(words), end)))
    numbers = (np.fromiter((*map(number.__getitem__, words), -2 - i), dtype=np.int64, count=len(words) + 1)
               for i, words in enumerate(texts))
    sequence = np.concatenate([np.zeros(0, dtype=np.int64), *numbers])
    for start in range(0, len(sequence), PORTION):
        catcher.append(sequence[start:start + PORTION])
    runs = catcher.runs()
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes)[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _groups(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of one portion or one longer text."""
    group, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if group and size + len(words) > PORTION:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words) + 1
    if group:
        yield group


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``row`` (a struct of all columns), ``runs`` and ``collapsed`` of every document.

    Words are separated by ASCII blanks.  ``runs`` lists start (word number), length and period
    of every run of at least ``min_length`` words and two periods, by start, then period.
    ``collapsed`` is the text with one period left of each run, its words joined by one space.
    Null texts count as empty: no runs and an empty text.  Repeated rows are judged one by one;
    an empty table gives an empty result.
    """
    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        runs, left = [], []
        for group in _groups(texts):
            for words, found in zip(group, runs_of(group, min_length)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                left.append(b" ".join(without_repeats(words, found)).decode())
        return pd.DataFrame({"runs": runs, "collapsed": left})

    return (docs.select(F.struct("*").alias("row"), search("text").alias("found"))
            .select("row", "found.runs", "found.collapsed"))
