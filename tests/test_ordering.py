"""Distributed numbering equals a plain per-group sort, including a hot group,
NULL group keys and NULL sort values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirelake.functions import ordering


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of all rows; one group key is NULL.
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randrange(40)}")
        score = None if i % 11 == 0 else rng.randrange(20)
        rows.append((f"id{i:05d}", group, score))
    return rows


def _expected(rows, desc=True):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    out = {}
    for group, members in by_group.items():
        # score desc with NULL first, then id asc
        members.sort(key=lambda r: (0 if r[2] is None else 1, -(r[2] or 0), r[0]))
        for pos, r in enumerate(members, 1):
            out[r[0]] = pos
    return out


def test_number_rows_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, grp string, score int").repartition(7)
    got = ordering.number_rows(df, [F.col("score").desc_nulls_first(), F.col("id").asc()],
                               ["grp"])
    result = {r["id"]: r["position"] for r in got.collect()}
    assert result == _expected(rows)
    assert got.count() == len(rows)


def test_number_rows_without_group(spark):
    rows = [(f"id{i:03d}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, score int").repartition(5)
    got = ordering.number_rows(df, [F.col("score").asc(), F.col("id").asc()])
    want = {r[0]: p for p, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1)}
    assert {r["id"]: r["position"] for r in got.collect()} == want


def test_page_rows_and_group_pages(spark):
    rows = [(f"id{i:03d}", "a" if i % 2 else "b", i) for i in range(95)]
    df = spark.createDataFrame(rows, "id string, grp string, v int")
    page = ordering.page_rows(df, [F.col("v").desc()], page=2, limit=20).collect()
    assert [r["position"] for r in sorted(page, key=lambda r: r["position"])] == list(range(21, 41))
    assert {r["v"] for r in page} == set(range(94 - 20, 94 - 40, -1))
    per = ordering.page_rows_per_group(df, ["grp"], [F.col("v").asc()], page=3, limit=10)
    got = sorted((r["grp"], r["position"], r["v"]) for r in per.collect())
    want = []
    for g in ("a", "b"):
        vs = sorted(v for _, gg, v in rows if gg == g)
        want += [(g, p, v) for p, v in enumerate(vs, 1) if 21 <= p <= 30]
    assert got == sorted(want)


def test_what_comes_before_and_after_each_row(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, g string, score int")
    got = {r.id: (r.last, r.sum, r.next) for r in ordering.before_each(
        df, ["g"], "id", latest={"last": F.col("score")}, total={"sum": F.col("score")},
        following={"next": F.col("score")}).collect()}
    seen, want = {}, {}
    for key, group, score in sorted(rows):
        last, total = seen.get(group, (None, 0))
        want[key] = last, total
        seen[group] = last if score is None else score, total + (score or 0)
    coming = {}
    for key, group, score in sorted(rows, reverse=True):
        want[key] += (coming.get(group),)
        coming[group] = coming.get(group) if score is None else score
    assert got == want
