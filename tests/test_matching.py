"""Duplicate accounts, recommended jobs and job alerts against plain SQL."""

from __future__ import annotations

import random
from decimal import Decimal

import duckdb
import pytest

from hirelake.operators import matching
from tests.events import at, table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (matching.duplicate_accounts, matching.DUPLICATE_ACCOUNTS_SQL),
    (matching.recommend_jobs, matching.RECOMMEND_JOBS_SQL),
    (matching.job_alerts, matching.JOB_ALERTS_SQL)])
def test_whole_tables(spark, sf001, job, sql):
    found = job(spark, sf001)
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert_same(found, duck(sf001), sql)


def test_chains_and_stars_of_accounts(spark):
    # Made-up people: a chain (each shares something with the next), a star around one number, and loners.
    users = [{"id": f"c{i}", "email": f" Chain{i}@x.org\t", "phone": f"+1 {i + 100}"} for i in range(9)]
    profiles = [{"id": f"p{i}", "user_id": f"c{i}", "phone": f"1-{i + 101}"} for i in range(9)]
    users += [{"id": f"s{i}", "email": "STAR@x.org" if i % 2 else f"s{i}@x.org", "phone": "(555) 1"} for i in range(20)]
    users += [{"id": "n1", "email": " ", "phone": "none"}, {"id": "n2", "email": "", "phone": ""}, {"id": "n3"}]
    profiles += [{"id": "lost", "user_id": "nobody", "phone": "5551"}]
    source = {"users": table(spark, "users", users), "user_profiles": table(spark, "user_profiles", profiles)}
    got = {r.user_id: (r.group_id, r.accounts) for r in matching.duplicate_accounts(spark, source).collect()}
    assert got == {f"c{i}": ("c0", 9) for i in range(9)} | {f"s{i}": ("s0", 20) for i in range(20)}


def test_a_busy_candidate_is_dealt_over_blocks(spark):
    rng = random.Random(3)
    rows = {("busy", f"j{j}") for j in range(60)} | {(f"c{i}", f"j{int(rng.random() ** 2 * 60)}") for i in range(300)}
    applied = spark.createDataFrame(sorted(rows), "candidate_id string, job_id string")
    active = spark.createDataFrame([(f"j{j}",) for j in range(0, 60, 2)], "job_id string")
    whole, dealt = [sorted(map(tuple, matching.job_neighbours(applied, active, 5, block).collect())) for block in (1000, 7)]
    assert whole == dealt and len(whole) == 60 * 5


def test_alerts_compare_text_as_written(spark, tmp_path):
    wishes = ["100%", "a_b", "C", " Dev ", "developer", "data  ops", "ÉCOLE", "zz"]
    users = [{"id": f"u{i}", "role": "candidate", "status": "active"} for i in range(len(wishes) + 2)]
    profiles = [{"id": f"p{i}", "user_id": f"u{i}", "is_actively_looking": True, "preferred_job_role": wish,
                 "preferred_location": "pune" if i == 3 else " ", "updated_at": at(0)} for i, wish in enumerate(wishes)]
    profiles += [{"id": "p8", "user_id": "u8", "is_actively_looking": True, "preferred_job_type": "Full_Time ", "updated_at": at(0)},
                 {"id": "p9", "user_id": "u9", "is_actively_looking": True, "preferred_industry": "it", "updated_at": at(0)}]
    titles = ["100% Remote", "1000 Remote", "a_b tester", "axb tester", "C", "Developer", "developer (C)", "Data  Ops", "école", None]
    jobs = [{"id": f"j{i:02}", "title": title, "status": "active", "location": "Pune, MH" if i % 3 else None, "industry_id": i % 3,
             "job_type": "full_time" if i % 2 else None, "created_at": at(i // 2)} for i, title in enumerate(titles * 4)]
    rows = {"users": users, "user_profiles": profiles, "jobs": jobs, "industries": [{"id": 1, "name": "IT "}, {"id": 2, "name": "Bank"}],
            "job_applications": [{"id": f"a{i}", "candidate_id": "u2", "job_id": f"j{i:02}"} for i in range(25, 40)]}
    for name, made in rows.items():
        table(spark, name, made).coalesce(1).write.parquet(str(tmp_path / "t" / f"{name}.parquet"))
    con = duckdb.connect()
    for name in rows:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/t/{name}.parquet/*.parquet')")
    assert_same(matching.job_alerts(spark, str(tmp_path / "t")), con, matching.JOB_ALERTS_SQL)


@pytest.mark.parametrize("searches, users", [(10_000, 100_000), (7, 40)])
def test_only_the_best_holders_leave_their_block(spark, searches, users):
    rng = random.Random(5)
    wanted = [(i, rng.sample(range(12), rng.randint(1, 9))) for i in range(60)] + [(60, [99])]
    years = {(f"u{u}", s): Decimal(rng.randrange(-20, 60)) / 10 for u in range(300) for s in rng.sample(range(12), rng.randint(1, 12))}
    holders = spark.createDataFrame([(*key, y) for key, y in years.items()], "user_id string, skill_id int, years decimal(4,1)")
    found = matching.best_holders(spark.createDataFrame(wanted, "search long, skills array<int>"), holders, 5, searches, users)
    # Joining searches to holders would move every pair of them.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    expected = []
    for search, skills in wanted:
        held = {}
        for (user, skill), y in years.items():
            if skill in skills:
                held.setdefault(user, []).append(y)
        best = sorted((-len(ys), -sum(ys), user) for user, ys in held.items())[:5]
        expected += [(search, i, user, -m, -y) for i, (m, y, user) in enumerate(best, 1)]
    got = found.select("search", "position", "user_id", "matched", "years").collect()
    assert sorted(map(tuple, got)) == expected
