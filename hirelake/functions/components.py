"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.plans.outputs import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step on edges u > v.  Every node links its neighbours - the larger
    ones, or itself and the smaller ones - to the smallest node it knows."""
    if larger:
        near = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    least = near.groupBy(F.col("u").alias("n")).agg(F.least(F.col("n"), F.min("v")).alias("m"))
    moved = near.join(least, near["u"] == least["n"])
    if larger:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """u and root, the smallest node it can reach, for every node of ``edges`` (u, v) but
    the roots themselves.

    Alternating star contractions: neighbourhoods are reduced to their minimum by grouped
    aggregates, so no node's neighbours are ever gathered.  Each round is checkpointed;
    the number of rounds grows with the logarithm of the graph.
    """
    edges = materialize(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), "edges")
    state = None
    while True:
        edges = materialize(_stars(_stars(edges, larger=True), larger=False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select("u", F.col("v").alias("root"))
        state = now
