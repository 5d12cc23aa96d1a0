"""Requests of mixed kinds against a replay one by one.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hirelake.plans import replay
from hirelake.sources import schemas
from tests.events import event, events_df, table

RATED = {"overall_rating": "4", "review_text": "fine"}


def new_id(prefix, seq):
    h = hashlib.md5(f"{prefix}:{seq}".encode()).hexdigest()
    return "-".join([h[:8], h[8:12], h[12:16], h[16:20], h[20:]])


def one_by_one(companies, jobs, applications, reviews, log):
    """What is left after every request in turn."""
    owned, jobs = dict(companies), dict(jobs)
    for seq, kind, actor, target, body in log:
        company = owned.get(actor)
        if kind == "company_update" and company is None:
            owned[actor] = new_id("company", seq)
        elif kind == "job_post" and company:
            jobs[new_id("job", seq)] = company, "active"
        elif kind == "job_update" and target in jobs and company == jobs[target][0]:
            jobs[target] = company, "closed"
        elif kind == "application_submit" and target in jobs and (actor, target) not in {a[:2] for a in applications.values()}:
            applications[new_id("application", seq)] = actor, target, "applied"
        elif kind == "application_status" and target in applications and company == jobs[applications[target][1]][0]:
            applications[target] = *applications[target][:2], body["status"]
        elif kind == "review_submit" and target in owned.values():
            held = [key for key, r in reviews.items() if r[:2] == (target, actor)]
            key = held[0] if held else new_id("review", seq)
            reviews[key] = target, actor, "pending", reviews[key][3] if held else None
        elif kind == "review_moderate" and target in reviews:
            if body["action"] == "delete":
                del reviews[target]
            else:
                reviews[target] = *reviews[target][:2], body["status"], reviews[target][3]
        elif kind == "review_respond" and target in reviews and company == reviews[target][0]:
            reviews[target] = *reviews[target][:3], body["employer_response"]
    return owned, jobs, applications, reviews


def test_mixed_kinds_equal_a_replay_one_by_one(spark, tmp_path):
    rng = random.Random(12)
    employers, candidates = [f"e{i}" for i in range(12)], [f"c{i}" for i in range(12)]
    companies = {e: f"co-{e}" for e in employers[:6]}
    jobs = {f"j{i}": (f"co-e{i % 6}", "active") for i in range(8)}
    applications = {f"a{i}": (f"c{i}", f"j{i}", "applied") for i in range(6)}
    reviews = {f"r{i}": (f"co-e{i % 6}", f"c{i}", "approved", None) for i in range(10)}
    made = {kind: [new_id(kind, seq) for seq in range(1, 700)] for kind in ("company", "job", "application", "review")}
    log = []
    for seq in range(1, 700):
        near = lambda kind, stored: rng.choice([*stored, rng.choice(made[kind][max(0, seq - 90):seq + 30])])
        kind = rng.choice(["company_update", "job_post", "job_update", "application_submit", "application_status",
                           *["review_submit", "review_moderate"] * 3, "review_respond"])
        actor = rng.choice(candidates if kind in ("application_submit", "review_submit") else employers)
        target, body = None, {}
        if kind in ("job_update", "application_submit"):
            target, body = near("job", jobs), {"op": "close"}
        elif kind == "application_status":
            target, body = near("application", applications), {"status": rng.choice(["hired", "rejected"])}
        elif kind == "review_submit":
            target, body = near("company", companies.values()), RATED
        elif kind == "review_moderate":
            actor, target = "boss", near("review", reviews)
            body = rng.choice([{"action": "delete"}, {"action": "status", "status": f"seen {seq}"}])
        elif kind == "review_respond":
            target, body = near("review", reviews), {"employer_response": f"thanks {seq}"}
        elif kind == "company_update":
            body = {"name": f"n{seq}"}
        log.append((seq, kind, actor, target, body))
    # Make sure that rows made by the log are named before and after they are there.
    source = {name: table(spark, name, []) for name in [*schemas.SNAPSHOT_TABLES, "candidate_skills"]}
    source |= {
        "api_events": events_df(spark, [event(*row) for row in log + log[::9]]),
        "users": table(spark, "users", [{"id": e, "role": "employer"} for e in employers] + [
            {"id": c, "role": "candidate"} for c in candidates] + [{"id": "boss", "role": "admin"}]),
        "companies": table(spark, "companies", [{"id": c, "owner_id": e} for e, c in companies.items()]),
        "jobs": table(spark, "jobs", [{"id": j, "company_id": c, "status": s} for j, (c, s) in jobs.items()]),
        "job_applications": table(spark, "job_applications", [
            {"id": a, "candidate_id": c, "job_id": j, "status": s} for a, (c, j, s) in applications.items()]),
        "company_reviews": table(spark, "company_reviews", [
            {"id": r, "company_id": c, "user_id": u, "status": s} for r, (c, u, s, _) in reviews.items()])}
    out = str(tmp_path / "next")
    replay.apply_change_requests(spark, source, out=out)
    owned, jobs, applications, reviews = one_by_one(companies, jobs, applications, reviews, log)
    rows = lambda name, *columns: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").select(*columns).collect()), key=repr)
    flat = lambda held: sorted(((key, *row) for key, row in held.items()), key=repr)
    assert rows("companies", "owner_id", "id") == sorted(owned.items())
    assert rows("jobs", "id", "company_id", "status") == flat(jobs)
    assert rows("job_applications", "id", "candidate_id", "job_id", "status") == flat(applications)
    assert rows("company_reviews", "id", "company_id", "user_id", "status", "employer_response") == flat(reviews)


def test_new_accounts_count_from_their_signup_on(spark, tmp_path):
    log = [event(1, "company_update", new_id("user", 2), body={"name": "too early"}),
           event(2, "signup", body={"email": "Boss@x.org", "role": "employer"}),
           event(3, "company_update", new_id("user", 2), body={"name": "Works"}),
           event(4, "oauth_login", body={"email": "boss@x.org", "provider": "g", "provider_id": "1"}),
           event(5, "oauth_login", body={"email": "new@x.org", "provider": "g", "provider_id": "2", "name": "Ann Lee"}),
           event(6, "profile_update", new_id("user", 5), body={"headline": "Cook"}),
           event(7, "signup", body={"email": "new@x.org"})]
    source = {name: table(spark, name, []) for name in schemas.SNAPSHOT_TABLES} | {"api_events": events_df(spark, log)}
    out = str(tmp_path / "next")
    replay.apply_change_requests(spark, source, out=out)
    rows = lambda name, *columns: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").select(*columns).collect()))
    assert rows("users", "id", "email", "email_verified") == sorted(
        [(new_id("user", 2), "boss@x.org", True), (new_id("user", 5), "new@x.org", True)])
    assert rows("companies", "owner_id", "name") == [(new_id("user", 2), "Works")]
    assert rows("user_profiles", "user_id", "headline") == [(new_id("user", 5), "Cook")]
    assert rows("rejects", "seq", "kind", "reason") == [(1, "company_update", "role_not_allowed"), (7, "signup", "taken")]
