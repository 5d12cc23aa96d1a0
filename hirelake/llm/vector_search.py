"""Exact nearest vectors by integer inner product.

Queries and candidates are dealt into blocks, and each pair of blocks is one task of
bounded size.  In it, every dimension is a term: the candidates with a non-zero weight in
it are its postings, and the queries' weights times theirs are added to a dense array of
scores.  Each query's best candidates are selected from its block by partition, and the
blocks' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"
#: Scores held at once in a task: queries by candidates.
TILE = (256, 16_384)


def usable(vector: Column) -> Column:
    """True for vectors whose components are all there and finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, number), F.lit(False))


def _quantised(vectors: list, scale: int, width: int) -> np.ndarray:
    """Rows of floor(scale * x); shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.floor(np.asarray(vector, dtype=np.float64) * scale)
    return out


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(queries), len(rows)), dtype=np.int64)
    for term in range(queries.shape[1]):
        weights, values = queries[:, term], rows[:, term]
        if not weights.any():
            continue
        postings = np.flatnonzero(values)
        if len(postings) == len(values):
            scores += np.multiply.outer(weights, values)
        elif len(postings):
            scores[:, postings] += np.multiply.outer(weights, values[postings])
    return scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, earlier ones first among equals."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def nearest(queries: DataFrame, rows: DataFrame, k: int = 10, scale: int = 1024,
            query_block: int = 4096, row_block: int = 65_536) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best of ``rows``.

    Both inputs hold vec_id and embedding; a row with the query's own id is no candidate.
    Components are floor(scale * x).  Ties go to the smaller id.  Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part.  Vectors
    of unequal length are compared as if filled up with zeros.
    """
    spark = rows.sparkSession
    queries, rows = [df.select(F.col("vec_id").cast("long"), "embedding")
                     .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for df in (queries, rows)]
    n_queries, n_rows = queries.count(), rows.count()
    across = max(1, -(-n_queries // query_block))
    # Small tables are dealt into smaller blocks to keep every core busy.
    down = max(1, -(-n_rows // row_block), min(spark.sparkContext.defaultParallelism * 2, n_rows // 1024))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(across).alias("q"), every(down).alias("r"))
    right = rows.select("*", block(down).alias("r"), every(across).alias("q"))

    def match(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        width = max([len(v) for part in (queries, rows) for v in part["embedding"]], default=0)
        asked, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        found: list[tuple] = []
        for a in range(0, len(asked), TILE[0]):
            weights = _quantised(list(queries["embedding"][a:a + TILE[0]]), scale, width)
            for b in range(0, len(ids), TILE[1]):
                part = ids[b:b + TILE[1]]
                scores = _scores(weights, _quantised(list(rows["embedding"][b:b + TILE[1]]), scale, width))
                for query, line in zip(asked[a:a + TILE[0]], scores):
                    others = part != query
                    line, near = line[others], part[others]
                    found += [(query, near[i], line[i]) for i in _best(line, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(match, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
