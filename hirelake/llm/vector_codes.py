"""Short codes for vectors: each part of a vector is replaced by the number of its nearest entry
in a codebook.

Codebooks come from Lloyd's rounds: every part goes to its nearest entry, and entries move to
the mean of their parts.  Vectors stay in blocks, and every block holds a cover tree for each
part: a node covers its points within a radius, and its children cover them within half of it.
If a node's centre is nearer to one entry than to any other by over twice the radius, so is
everything below: the whole subtree is assigned at once, and running totals over the tree's
order give the sum of its points.  Only the other nodes are opened, down to single points, which
are compared exactly.  Trees are built once and serve all rounds.

All arithmetic that decides a result is on whole numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import written
from hirelake.llm.vector_search import usable

#: Components of this size or more would exceed exact whole-number sums.
LIMIT = 1 << 16


class CoverTree(NamedTuple):
    """``points`` in the order of the leaves; ``order`` tells which they were before.  A node
    covers the points from start to end, all within its ``radius`` of the point ``centre``; its
    children are the nodes from first to last."""
    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray  # rows of centre, start, end, first, last
    radius: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows: one row for each of ``a``."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    # Below 2^53, whole numbers are exact as floats, which multiply much faster.
    kind = np.float64 if 4 * a.shape[1] * int(largest) ** 2 < 1 << 53 else object
    a, b = a.astype(kind), b.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]


def build_tree(points: np.ndarray) -> CoverTree:
    """The cover tree of at least one point."""
    apart = np.sqrt(squared_distances(points, points).astype(np.float64))
    order, nodes, radius = np.zeros(len(points), dtype=np.int64), [], []
    waiting, made = [(0, np.arange(len(points)), 0)], 1
    for centre, members, start in waiting:
        reach = float(apart[centre, members].max())
        first = made
        if reach == 0:
            order[start:start + len(members)] = members
        else:
            left, at, pivot = members, start, centre
            while len(left):
                near = apart[pivot, left] <= reach / 2
                waiting.append((pivot, left[near], at))
                at, made, left = at + int(near.sum()), made + 1, left[~near]
                pivot = left[0] if len(left) else None
        nodes.append((centre, start, start + len(members), first, made))
        radius.append(reach)
    nodes = np.array(nodes)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    nodes[:, 0] = place[nodes[:, 0]]
    return CoverTree(points[order], order, nodes, np.array(radius))


def assign(tree: CoverTree, codebook: np.ndarray) -> np.ndarray:
    """Rows (start, end, entry): the stretches of the tree's points whose nearest entry is known."""
    active, found = np.zeros(1, dtype=np.int64), []
    while len(active):
        nodes, radius = tree.nodes[active], tree.radius[active]
        squares = squared_distances(tree.points[nodes[:, 0]], codebook)
        entry = squares.argmin(axis=1)  # the lowest of equals
        away = np.sqrt(squares.astype(np.float64))
        nearest = away[np.arange(len(away)), entry]
        away[np.arange(len(away)), entry] = np.inf
        # Roots are rounded, so a little more than twice the radius is asked for.
        sure = (radius == 0) | (away.min(axis=1) - nearest > 2 * radius + 1e-9 * (1 + nearest + radius))
        found.append(np.column_stack([nodes[sure, 1:3], entry[sure]]))
        first, last = nodes[~sure, 3], nodes[~sure, 4]
        many = last - first
        active = np.repeat(last - np.cumsum(many), many) + np.arange(many.sum())
    return np.concatenate(found)


BLOCK = "vec_ids array<long>, labels array<string>, trees binary"


def _plant(vectors: DataFrame, parts: int, width: int, scale: int, block: int) -> DataFrame:
    """Blocks of vectors, each with one tree for every part."""
    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), block):
                rows = batch.iloc[at:at + block]
                whole = whole_numbers(rows["embedding"], width, scale)
                trees = [build_tree(part) for part in np.split(whole, parts, axis=1)]
                ids = [None if i is pd.NA else int(i) for i in rows["vec_id"].astype("Int64")]
                yield pd.DataFrame({"vec_ids": [ids], "labels": [rows["label"].tolist()], "trees": [pickle.dumps(trees)]})

    return written(vectors.mapInPandas(grow, BLOCK), "vector-trees")


def whole_numbers(vectors: pd.Series | list, width: int, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.floor(np.asarray(vector, dtype=np.float64) * scale)
    return out


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One more place at the end counts the parts.
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            for trees in map(pickle.loads, batch["trees"]):
                for total, codebook, tree in zip(sums, codebooks, trees):
                    start, end, entry = assign(tree, codebook).T
                    running = np.zeros((len(tree.points) + 1, total.shape[1]), dtype=np.int64)
                    running[1:, :-1] = np.cumsum(tree.points, axis=0)
                    running[:, -1] = np.arange(len(running))
                    np.add.at(total, entry, running[end] - running[start])
        yield pd.DataFrame({"place": np.arange(sums.size), "total": sums.ravel()})

    # One row for each number of the codebooks.
    totals = (blocks.select("trees").mapInPandas(add_up, "place long, total long").groupBy("place")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=object)
    for place, total in totals:
        sums[np.unravel_index(place, sums.shape)] = int(total)
    moved, used = codebooks.copy(), sums[:, :, -1] > 0
    moved[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)
    return moved


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
             block: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, ``codes`` (an entry for each part) and ``error`` (squared distance) of all
    usable ``vectors`` (vec_id, embedding, label), and the codebooks: parts x entries x length.

    Components are floor(scale * x).  Codebooks start with the vectors of the smallest ids;
    there are fewer entries if there are fewer vectors.  An entry without parts stays where it is,
    and of equally near entries the first one counts.

    Vectors that are null or hold null or non-finite components, or any of 65,536 or more in size,
    take no part.  Shorter vectors are filled up with zeros, as are lengths that do not divide
    into parts.  Rows without an id are coded but start no codebook before others; repeated rows
    are coded one by one.  An empty table gives an empty result.
    """
    small = F.forall("embedding", lambda x: F.abs(x) < LIMIT)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string")).where(
        usable(F.col("embedding")) & small)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts) * parts
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    start = whole_numbers([row.embedding for row in first], width, scale)
    codebooks = np.stack(np.split(start, parts, axis=1))
    blocks = _plant(vectors, parts, width, scale, block)
    for _ in range(rounds if len(first) else 0):
        codebooks = _moved(blocks, codebooks)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["vec_ids"], batch["labels"], map(pickle.loads, batch["trees"])):
                codes, error = np.zeros((len(ids), parts), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
                for part, (codebook, tree) in enumerate(zip(codebooks, trees)):
                    found = assign(tree, codebook)
                    start, end, entry = found[np.argsort(found[:, 0])].T
                    nearest = np.repeat(entry, end - start)
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - codebook[nearest]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": pd.array(ids, dtype="Int64"), "label": labels, "codes": codes.tolist(),
                                    "error": error})

    return blocks.mapInPandas(code, "vec_id long, label string, codes array<int>, error long"), codebooks
