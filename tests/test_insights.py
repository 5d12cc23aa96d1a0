"""Insight queries against brute-force Python versions over sf0.01."""

from __future__ import annotations

import math

from hirelake.operators import insights
from hirelake.sources.catalog import Catalog
from tests.oracle import assert_same, duck


def test_data_quality_matches_reference_sql(spark, sf001):
    assert_same(insights.data_quality_report(spark, sf001), duck(sf001),
                insights.DATA_QUALITY_REPORT_SQL)


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_review_response_times_brute_force(spark, sf001):
    reviews = [r for r in Catalog(spark, sf001).table("company_reviews").collect()
               if r["status"] == "approved"]
    got = {r["company_id"]: r for r in insights.review_response_times(spark, sf001).collect()}
    by_company = {}
    for r in reviews:
        by_company.setdefault(r["company_id"], []).append(r)
    for company, rows in got.items():
        mine = by_company.get(company, [])
        answered = [r for r in mine if r["employer_response"] is not None
                    and r["employer_responded_at"] is not None]
        assert rows["approved_reviews"] == len(mine) and rows["answered"] == len(answered)
        hours = [(r["employer_responded_at"] - r["created_at"]).total_seconds() / 3600
                 for r in answered if r["employer_responded_at"] >= r["created_at"]]
        if hours:
            assert math.isclose(rows["median_hours"], _nearest_rank(hours, 0.5), rel_tol=1e-9)
            assert math.isclose(rows["p90_hours"], _nearest_rank(hours, 0.9), rel_tol=1e-9)
        else:
            assert rows["median_hours"] is None


def test_skill_supply_demand_brute_force(spark, sf001):
    t = Catalog(spark, sf001)
    owners = {r["owner_id"] for r in t.table("companies").collect()}
    posted = {}
    seen = set()
    for e in t.table("api_events").filter("kind = 'job_post'").collect():
        if e["seq"] in seen or e["actor_id"] not in owners:
            continue
        seen.add(e["seq"])
        ids = set()
        for token in (e["body"].get("skill_ids") or "").split(","):
            token = token.strip()
            if token.lstrip("+-").isdigit():
                ids.add(int(token))
        for skill in ids:
            posted[skill] = posted.get(skill, 0) + 1
    holders = {}
    for r in t.table("candidate_skills").collect():
        holders.setdefault(r["skill_id"], set()).add(r["user_id"])
    got = {r["skill_id"]: r for r in insights.skill_supply_demand(spark, sf001).collect()}
    assert len(got) == t.table("skills").count()
    for skill, row in got.items():
        assert row["posted_jobs"] == posted.get(skill, 0)
        assert row["candidates"] == len(holders.get(skill, ()))
