"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins.  Boosting goes round the features in turn and
fits a shallow tree to the present errors on one feature at a time; a feature's trees add
up to one lookup table.  The pairs of features that explain most of what is left get
tables of their own in the same way.  A text's score is the sum of one entry from each
table, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_words", "word_length", "symbols", "marks", "bars", "capitals", "digits", "stops", "beyond_ascii",
            "distinct_words", "repeats", "words_per_line", "repeated_lines"]


def _bytes_in(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), dtype=np.uint8)


SYMBOLS, MARKS, BARS, STOPS, DIGITS = map(_bytes_in, ("#$%&*<>{}[]=_~^\\/@+", "!?", "|", ".,;:", "0123456789"))


def text_features(text: str | None) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; an empty text has zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    seen, n = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256), len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [np.log(n), len(raw) / n, seen[SYMBOLS].sum() / n, seen[MARKS].sum() / n, seen[BARS].sum() / n,
            seen[65:91].sum() / len(raw), seen[DIGITS].sum() / len(raw), seen[STOPS].sum() / n,
            seen[128:].sum() / len(raw), len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            n / len(lines), 1 - len(set(lines)) / len(lines)]


def _cut(gain_of: np.ndarray, weight_of: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """A shallow tree over ordered bins: the step of each bin (Newton, lightly shrunk)."""
    left, right = gain_of.cumsum()[:-1], weight_of.cumsum()[:-1]
    total, mass = gain_of.sum(), weight_of.sum()
    if depth and len(gain_of) > 1:
        gains = left ** 2 / (right + 1) + (total - left) ** 2 / (mass - right + 1) - total ** 2 / (mass + 1)
        k = int(np.argmax(gains))
        if gains[k] > 1e-6:
            return np.concatenate([_cut(gain_of[:k + 1], weight_of[:k + 1], depth - 1),
                                   _cut(gain_of[k + 1:], weight_of[k + 1:], depth - 1)])
    return np.full(len(gain_of), total / (mass + 1))


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def logit(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(self.bins(x))))


def fit(x: np.ndarray, y: np.ndarray, max_bins: int = 24, rounds: int = 150, rate: float = 0.1,
        depth: int = 2, n_pairs: int = 6) -> AdditiveModel:
    """Fit the tables to labels ``y`` (0 or 1).  Without rows of both labels every score
    is the share of label 1, or one half."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(y) else np.zeros(0) for column in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    score = np.full(len(y), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, j], w, len(table)) for w in errors())
            step = rate * _cut(g, h, depth)
            table += step
            score += step[bins[:, j]]

    def grid(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return [np.bincount(bins[:, i] * shape[1] + bins[:, j], w, shape[0] * shape[1]).reshape(shape)
                for w in errors()]

    def corners(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        """The best tree with one cut in each feature: its gain and its four steps."""
        best, steps = 0.0, np.zeros_like(g)
        a, b = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
        parts = [(c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1],
                  c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1]) for c in (a, b)]
        gains = sum(p ** 2 / (q + 1) for p, q in zip(*parts))
        if gains.size:
            r, c = np.unravel_index(int(np.argmax(gains)), gains.shape)
            best, value = float(gains[r, c]), [p[r, c] / (q[r, c] + 1) for p, q in zip(*parts)]
            steps[:r + 1, :c + 1], steps[:r + 1, c + 1:], steps[r + 1:, :c + 1], steps[r + 1:, c + 1:] = value
        return best, steps

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -corners(*grid(*p))[0])
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[:n_pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * corners(*grid(i, j))[1]
            table += step
            score += step[bins[:, i], bins[:, j]]
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """A model of ``labels`` (doc_id, label) from at most ``max_rows`` of them, those whose
    ids hash lowest.  That bound also limits the broadcast and what the driver holds."""
    chosen = F.broadcast(labels.where("doc_id is not null and label in (0, 1)")
                         .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
                         .select("doc_id", "label"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([text_features(t) for t in batch["text"]], dtype=float).reshape(-1, len(FEATURES))
            yield pd.DataFrame(rows, columns=FEATURES).assign(
                doc_id=batch["doc_id"].to_numpy(), label=batch["label"].to_numpy())

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", doc_id long, label int"
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInPandas(describe, schema).toPandas()
    found = found.sort_values(["doc_id", *FEATURES])  # the same sums in every run
    return fit(found[FEATURES].to_numpy(), found["label"].to_numpy(dtype=float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document.  Null and empty texts share one score;
    repeated rows are scored one by one."""
    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([text_features(t) for t in batch["text"]], dtype=float).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.probability(rows)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rate, "doc_id long, score double")
