"""Positions, pages and per-group top-n without funnelling a group through one task.

* ``number_rows`` numbers every row of each group (or of the whole table).  A
  range shuffle on (group, order) splits a hot group over many partitions;
  each partition numbers its own rows and adds the row counts of the same
  group in earlier partitions.  The tagged rows are checkpointed once, so
  both uses see the same partition ids.  The offsets table has one row per
  (partition, group), so its window is bounded by the partition count, and
  adaptive execution decides at run time whether to broadcast it.
* ``first_rows_per_group`` keeps the first n rows per group; Spark plans it
  as a partial window-group limit before the shuffle, so a hot group ships
  at most n rows per map task.
* ``before_each`` tells every row what earlier rows of its group hold, over the same kind
  of range shuffle; only groups cut by a partition's edge are carried over.
* ``top_rows`` / ``page_rows`` take a bounded global prefix (one ordered take).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.outputs import materialize


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n within each ``group`` following ``order``.

    ``order`` must end in a unique key so that positions are deterministic.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # The tags depend on partition ids, so they are computed once and read by
    # both branches below (recomputing the range shuffle could place rows in
    # other partitions).
    tagged = materialize(df.repartitionByRange(*keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()), "numbering")
    alias = {g: f"_g{i}" for i, g in enumerate(group)}
    counts = (tagged.groupBy("_part", *group)
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(F.col("_part").alias("_opart"), "_first", "_before",
                       *[F.col(g).alias(a) for g, a in alias.items()]))
    cond = tagged["_part"] == offsets["_opart"]
    for g, a in alias.items():
        cond = cond & tagged[g].eqNullSafe(offsets[a])
    if not group:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, cond, "inner")
    position = (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.withColumn(name, position).drop(
        "_part", "_row", "_opart", "_first", "_before", *alias.values())


def first_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         n: int, name: str = "position") -> DataFrame:
    """Rows 1..n of each group, numbered in ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def page_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                        page: int, limit: int, name: str = "position") -> DataFrame:
    """Positions (page-1)*limit+1 .. page*limit within each group."""
    page, limit = int(page), int(limit)
    kept = first_rows_per_group(df, group, order, page * limit, name)
    return kept.filter(F.col(name) > (page - 1) * limit)


def top_rows(df: DataFrame, order: Sequence[Column], k: int,
             name: str = "position") -> DataFrame:
    """The first k rows in ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def page_rows(df: DataFrame, order: Sequence[Column], page: int, limit: int,
              name: str = "position") -> DataFrame:
    """Positions (page-1)*limit+1 .. page*limit of the whole result."""
    page, limit = int(page), int(limit)
    if page < 1 or limit < 1:
        return top_rows(df, order, 0, name)
    head = top_rows(df, order, page * limit, name)
    return head.filter(F.col(name) > (page - 1) * limit)


def attach_group_values(df: DataFrame, keys: Sequence[str], values: dict[str, Column]
                        ) -> DataFrame:
    """Each row with aggregates over the rows sharing its key (NULL keys form a
    group), e.g. the first seq of a key.  A grouped aggregate, reduced on the map
    side, is joined back on the key, so even a hot key is never buffered whole in
    one task the way a window over the key would be."""
    alias = {k: f"_key{i}" for i, k in enumerate(keys)}
    grouped = df.groupBy(*[F.col(k).alias(a) for k, a in alias.items()]).agg(
        *[v.alias(name) for name, v in values.items()])
    cond = None
    for k, a in alias.items():
        c = df[k].eqNullSafe(grouped[a])
        cond = c if cond is None else cond & c
    return df.join(grouped, cond, "left").drop(*alias.values())


def before_each(df: DataFrame, group: Sequence[str], order: str, latest: dict[str, Column] | None = None,
                total: dict[str, Column] | None = None, following: dict[str, Column] | None = None) -> DataFrame:
    """Each row with what other rows of its ``group`` hold (NULL keys form a group): the ``latest``
    value that is not NULL among earlier rows, the ``total`` of earlier rows, and the first value
    that is not NULL among the ``following`` rows.

    Rows are range-partitioned by (group, order), so a hot group is cut like any other.  A group
    that spans partitions gets what the others hold from a table with at most two rows for each
    partition.
    """
    latest, total, following = latest or {}, total or {}, following or {}
    values = {f"_v_{name}": value for name, value in {**latest, **total, **following}.items()}
    tagged = materialize(df.withColumns(values)
                         .repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], F.col(order))
                         .withColumn("_part", F.spark_partition_id()), "ordered")
    place = lambda v: F.when(F.col(v).isNotNull(), F.col(order))

    alias = {g: f"_g{i}" for i, g in enumerate(group)}
    parts = tagged.groupBy("_part", *group).agg(
        *[F.max_by(f"_v_{n}", place(f"_v_{n}")).alias(f"_c_{n}") for n in latest],
        *[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in total],
        *[F.min_by(f"_v_{n}", place(f"_v_{n}")).alias(f"_c_{n}") for n in following])
    by_part = Window.partitionBy(*group).orderBy("_part")
    ahead, behind = by_part.rowsBetween(Window.unboundedPreceding, -1), by_part.rowsBetween(1, Window.unboundedFollowing)
    other = parts.select(
        F.col("_part").alias("_opart"), *[F.col(g).alias(a) for g, a in alias.items()],
        F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("_spans"),
        *[F.last(f"_c_{n}", ignorenulls=True).over(ahead).alias(f"_o_{n}") for n in latest],
        *[F.sum(f"_c_{n}").over(ahead).alias(f"_o_{n}") for n in total],
        *[F.first(f"_c_{n}", ignorenulls=True).over(behind).alias(f"_o_{n}") for n in following])
    # A partition shares no groups with others but its first and its last.
    other = F.broadcast(other.filter("_spans > 1").drop("_spans"))
    same = tagged["_part"] == other["_opart"]
    for g, a in alias.items():
        same = same & tagged[g].eqNullSafe(other[a])
    inside = Window.partitionBy("_part", *group).orderBy(order)
    ahead, behind = inside.rowsBetween(Window.unboundedPreceding, -1), inside.rowsBetween(1, Window.unboundedFollowing)
    local = tagged.withColumns({
        **{f"_l_{n}": F.last(f"_v_{n}", ignorenulls=True).over(ahead) for n in latest},
        **{f"_l_{n}": F.sum(f"_v_{n}").over(ahead) for n in total},
        **{f"_l_{n}": F.first(f"_v_{n}", ignorenulls=True).over(behind) for n in following}})
    zero = F.lit(0)
    return local.join(other, same, "left").select(
        *df.columns, *[F.coalesce(f"_l_{n}", f"_o_{n}").alias(n) for n in [*latest, *following]],
        *[(F.coalesce(f"_l_{n}", zero) + F.coalesce(f"_o_{n}", zero)).alias(n) for n in total])
