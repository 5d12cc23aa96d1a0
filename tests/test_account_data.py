"""Merged accounts, exported account data and account changes.  All people here are made up for the tests."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

import pytest

from hirelake.operators import account_data, insights, matching, salaries
from hirelake.operators.billing import verify_callbacks
from hirelake.plans.account_changes import apply_account_changes
from hirelake.sources.catalog import catalog
from tests.events import at, event, events_df, table
from tests.oracle import assert_same, duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def with_view(con, name, df):
    con.register(name, df.toPandas())
    return con


def test_merged_accounts_match_sql_and_merge_once(spark, folder, tmp_path):
    out = str(tmp_path / "merged")
    passed = account_data.merge_accounts(spark, folder, out=out)
    con = with_view(duck(folder), "duplicate_accounts", matching.duplicate_accounts(spark, folder))
    assert_same(passed, con, account_data.MERGE_ACCOUNTS_SQL)
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in ["users", *account_data.OWNER_COLUMNS]}
    lost = {r.table: r["count"] for r in passed.filter("not kept").groupBy("table").count().collect()}
    for name in account_data.OWNER_COLUMNS:
        before = con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        assert tables[name].count() == before - lost.get(name, 0)
    assert account_data.merge_accounts(spark, tables).isEmpty()


def test_exported_data_matches_sql(spark, folder, tmp_path):
    out = str(tmp_path / "data")
    listed = account_data.export_account_data(spark, folder, out=out)
    assert_same(listed, duck(folder), account_data.EXPORT_ACCOUNT_DATA_SQL)
    documents = [json.loads(r.value) for r in spark.read.text(f"{out}/documents").collect()]
    held = {(d["users"][0]["id"], name): [str(row.get("id", row.get("seq"))) for row in rows] for d in documents for name, rows in d.items()}
    assert held == {(r.user_id, r.table): r.ids for r in listed.collect()}
    for d in documents:
        assert "password_hash" not in d["users"][0]
        for e in d.get("api_events", []):
            assert not {"password", "otp", "code", "token_hash"} & set(e["body"])


def test_exported_texts_are_moved_once(spark, sf001):
    rows = account_data.personal_rows(catalog(spark, sf001))
    plan = account_data.account_documents(rows)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1  # requests without a user, by address
    executed = account_data.account_documents(rows)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(", executed)) == 2  # the rows, and the distinct addresses


def test_revenue_and_matches_equal_sql(spark, folder):
    con = with_view(duck(folder), "verify_callbacks", verify_callbacks(spark, folder).select("order_id", "is_success"))
    assert_same(insights.revenue_report(spark, folder), con, insights.REVENUE_REPORT_SQL)
    assert_same(matching.match_candidates(spark, folder), con, matching.MATCH_CANDIDATES_SQL)


def test_estimates_follow_titles_and_stay_sound_without_them(spark):
    rng = random.Random(4)
    told = [{"id": f"t{i}", "title": [" Cook", "COOK ", "cook"][i % 3] if i % 50 == 0 else f"Job {i % 50}",
             "salary_min": None if i % 7 == 0 else 1000 * (1 + i % 50), "salary_currency": rng.choice(["INR", "USD", None])} for i in range(2000)]
    noise = [{"id": f"n{i}", "title": rng.choice([None, f"x{rng.randrange(200)}"]), "salary_min": rng.randrange(100, 90_000)}
             for i in range(2000)]
    for jobs, limit in ((told, 0.5), (noise, 1.1)):
        rows = [{**j, "salary_min": None if j["salary_min"] is None else Decimal(j["salary_min"])} for j in jobs]
        found = salaries.estimate_salaries(spark, {"jobs": table(spark, "jobs", rows)}).collect()
        pay = {j["id"]: j["salary_min"] for j in jobs}
        tested = {r.job_id for r in found if r.held_out}
        learned = sorted(p for j, p in pay.items() if p is not None and j not in tested)
        assert {r.job_id for r in found} == tested | {j for j, p in pay.items() if p is None}
        assert all(learned[0] <= r.estimate <= learned[-1] for r in found)
        assert 0.15 < len(tested) / (len(learned) + len(tested)) < 0.25
        middle = learned[len(learned) // 2]
        error = sum(abs(r.estimate - pay[r.job_id]) for r in found if r.held_out)
        assert error <= limit * sum(abs(middle - pay[j]) for j in tested)
    nothing = table(spark, "jobs", [{"id": "a"}, {"id": "b", "title": "x"}])
    assert salaries.estimate(nothing).isEmpty()


def accounts_one_by_one(users, log):
    """(email, role, verified) of every account after each event in turn."""
    accounts = [dict(u) for u in users]
    links, codes = set(), {}
    for seq, kind, body in log:
        email = body.get("email")
        same = [a for a in accounts if a["email"] == email]
        if kind == "signup":
            email = email.strip(" ").lower()
            if "@" in email and all(a["email"].strip(" ").lower() != email for a in accounts):
                accounts.append({"id": f"~{seq}", "email": email, "role": "candidate", "email_verified": False})
        elif kind == "oauth_login" and email.strip(" "):
            if body["provider_id"] not in links:
                links.add(body["provider_id"])
                if same:
                    min(same, key=lambda a: a["id"])["email_verified"] = True
                else:
                    accounts.append({"id": f"~{seq}", "email": email, "role": "candidate", "email_verified": True})
        elif kind == "otp_issued":
            codes.setdefault(email, []).append(body["code"])
        elif kind == "otp_attempt" and codes.get(email) and codes[email][-1] == body["otp"]:
            codes[email].pop()
            if same:
                min(same, key=lambda a: a["id"])["email_verified"] = True
    return sorted((a["email"], a["role"], a["email_verified"]) for a in accounts)


@pytest.mark.parametrize("seed", [1, 2])
def test_account_changes_equal_a_replay_one_by_one(spark, seed):
    rng = random.Random(seed)
    emails = [form.format(i) for i in range(60) for form in ("p{}@x.org", "P{}@x.org", " p{}@x.org")] + ["", "nobody"]
    users = [{"id": f"u{i}", "email": rng.choice(emails[:90]), "role": "candidate", "email_verified": i % 5 == 0} for i in range(25)]
    log = []
    for seq in range(1, 500):
        kind = rng.choice(["signup", "oauth_login", "otp_issued", "otp_attempt"])
        body = {"email": rng.choice(emails)}
        if kind == "oauth_login":
            body |= {"provider": "g", "provider_id": str(rng.randrange(150))}
        elif kind == "otp_issued":
            body |= {"type": "email_verification", "code": rng.choice(["111111", "222222"]), "expires_at": "2030-01-01T00:00:00Z"}
        elif kind == "otp_attempt":
            body |= {"type": "email_verification", "otp": rng.choice(["111111", "222222"])}
        log.append((seq, kind, body))
    rows = [event(seq, kind, body=body) for seq, kind, body in log]
    source = {"users": table(spark, "users", [{**u, "created_at": at(0)} for u in users]), "api_events": events_df(spark, rows + rows[::7])}
    got = apply_account_changes(spark, source)
    assert sorted((r.email, r.role, r.email_verified) for r in got.collect()) == accounts_one_by_one(users, log)
