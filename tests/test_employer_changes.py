"""Employer-side and moderation replays on small made-up tables."""

from __future__ import annotations

from decimal import Decimal

from hirelake.operators import changes
from tests.events import at, event, events_df, table


def _companies(spark):
    return table(spark, "companies", [
        {"id": "c1", "owner_id": "e1", "name": "One", "created_at": at(0), "updated_at": at(0)},
        {"id": "c2", "owner_id": "e2", "name": "Two", "created_at": at(0), "updated_at": at(0)},
        {"id": "c0", "owner_id": "e2", "name": "Zero", "created_at": at(0), "updated_at": at(0)},
    ])


def _jobs(spark):
    return table(spark, "jobs", [
        {"id": "j1", "company_id": "c1", "title": "A", "status": "active", "openings": 2,
         "salary_min": Decimal("10.00"), "created_at": at(0), "updated_at": at(0)},
        {"id": "j2", "company_id": "c2", "title": "B", "status": "active", "openings": 1,
         "created_at": at(0), "updated_at": at(0)},
    ])


def test_application_status_only_own_jobs(spark):
    apps = table(spark, "job_applications", [
        {"id": "a1", "candidate_id": "u1", "job_id": "j1", "status": "applied",
         "applied_at": at(0), "updated_at": at(0)},
        {"id": "a2", "candidate_id": "u1", "job_id": "j2", "status": "applied",
         "applied_at": at(0), "updated_at": at(0)}])
    rows = [
        event(1, "application_status", "e1", "a1", {"status": "reviewing", "employer_note": "n"}),
        event(2, "application_status", "e1", "a1", {"status": "Hired"}),       # bad case
        event(3, "application_status", "e1", "a2", {"status": "hired"}),       # not e1's job
        event(4, "application_status", "e2", "a2", {"status": "withdrawn"}),   # not allowed
        event(5, "application_status", "e1", "a1", {"status": "shortlisted"}),
        event(6, "application_status", "e1", "zz", {"status": "hired"}),
    ]
    out, rejects = changes.replay_application_status(apps, _jobs(spark), _companies(spark),
                                                     events_df(spark, rows))
    got = {r["id"]: (r["status"], r["employer_note"], r["updated_at"]) for r in out.collect()}
    assert got == {"a1": ("shortlisted", None, at(5)), "a2": ("applied", None, at(0))}
    assert sorted((r["seq"], r["reason"]) for r in rejects.collect()) == [
        (2, "bad_status"), (3, "not_owner"), (4, "bad_status"), (6, "unknown_application")]


def test_reviews_submit_respond_moderate(spark):
    reviews = table(spark, "company_reviews", [
        {"id": "r1", "company_id": "c1", "user_id": "u1", "overall_rating": 2,
         "review_text": "old", "employer_response": "thanks", "status": "approved",
         "created_at": at(0), "updated_at": at(0)}])
    users = table(spark, "users", [
        {"id": "m1", "email": "m@x.test", "role": "admin", "status": "active",
         "email_verified": True, "phone_verified": True, "created_at": at(0), "updated_at": at(0)},
        {"id": "e1", "email": "e@x.test", "role": "employer", "status": "active",
         "email_verified": True, "phone_verified": True, "created_at": at(0), "updated_at": at(0)}])
    submits = [
        event(1, "review_submit", "u1", "c1", {"overall_rating": "5", "review_text": "new",
                                               "work_culture": "4"}),
        event(2, "review_submit", "u1", "c1", {"overall_rating": "six", "review_text": "x"}),
        event(3, "review_submit", "u2", "c1", {"overall_rating": "3", "review_text": "  "}),
        event(4, "review_submit", "u2", "c2", {"overall_rating": "4", "review_text": "ok",
                                               "management": "0"}),
        event(5, "review_submit", "u3", "c9", {"overall_rating": "4", "review_text": "ok"}),
        event(6, "review_submit", "u2", "c2", {"overall_rating": "4", "review_text": "fine"}),
    ]
    out, rejects = changes.replay_review_submits(reviews, _companies(spark),
                                                 events_df(spark, submits))
    got = {(r["company_id"], r["user_id"]): r for r in out.collect()}
    r1 = got[("c1", "u1")]
    assert (r1["id"], r1["overall_rating"], r1["work_culture"], r1["review_text"], r1["status"],
            r1["employer_response"]) == ("r1", 5, 4, "new", "pending", "thanks")
    assert got[("c2", "u2")]["review_text"] == "fine" and got[("c2", "u2")]["status"] == "pending"
    assert sorted((r["seq"], r["reason"]) for r in rejects.collect()) == [
        (2, "bad_rating"), (3, "missing_text"), (4, "bad_sub_rating"), (5, "unknown_company")]

    responses = [event(7, "review_respond", "e1", "r1", {"employer_response": "first"}),
                 event(8, "review_respond", "e2", "r1", {"employer_response": "not mine"}),
                 event(9, "review_respond", "e1", "r1", {"employer_response": "second"})]
    responded, rejected = changes.replay_review_responses(out, _companies(spark),
                                                          events_df(spark, responses))
    r1 = {r["id"]: r for r in responded.collect()}["r1"]
    assert (r1["employer_response"], r1["employer_responded_at"], r1["status"]) == (
        "second", at(9), "pending")
    assert [r["seq"] for r in rejected.collect()] == [8]

    moderation = [event(10, "review_moderate", "m1", "r1", {"action": "status", "status": "x"}),
                  event(11, "review_moderate", "e1", "r1", {"action": "delete"}),
                  event(12, "review_moderate", "m1", "r1", {"action": "status",
                                                            "status": "approved "})]
    moderated, refused = changes.replay_moderation(responded, users, events_df(spark, moderation))
    statuses = {r["id"]: r["status"] for r in moderated.collect()}
    assert statuses["r1"] == "approved " and [r["seq"] for r in refused.collect()] == [11]
    deleted, _ = changes.replay_moderation(responded, users, events_df(spark, [
        event(13, "review_moderate", "m1", "r1", {"action": "delete"})]))
    assert "r1" not in {r["id"] for r in deleted.collect()}


def test_post_and_update_jobs(spark):
    posts = [
        event(1, "job_post", "e1", body={"title": "Chef", "salary_min": "100", "openings": "0",
                                         "skill_ids": "5, 7,5,x,"}),
        event(2, "job_post", "e2", body={"title": "Cook", "openings": "3", "skill_ids": ""}),
        event(3, "job_post", "nobody", body={"title": "Ghost"}),
    ]
    jobs, job_skills, rejects, posted = changes.replay_job_posts(
        _jobs(spark), _companies(spark), events_df(spark, posts))
    got = {r["seq"]: (r["company_id"], r["openings"], r["skills"], r["status"], r["views"],
                      r["salary_currency"]) for r in posted.collect()}
    assert got == {1: ("c1", 1, 2, "active", 0, "INR"), 2: ("c0", 3, 0, "active", 0, "INR")}
    assert sorted(r["skill_id"] for r in job_skills.collect()) == [5, 7]
    assert [r["reason"] for r in rejects.collect()] == ["no_company"]
    assert jobs.count() == 4

    updates = [
        event(4, "job_update", "e1", "j1", {"op": "update", "title": "A2", "openings": ""}),
        event(5, "job_update", "e1", "j1", {"op": "close"}),
        event(6, "job_update", "e1", "j2", {"op": "close"}),                  # not e1's job
        event(7, "job_update", "e1", "j1", {"op": "update", "title": "A3", "salary_min": "5"}),
    ]
    out, refused = changes.replay_job_updates(_jobs(spark), _companies(spark),
                                              events_df(spark, updates))
    got = {r["id"]: (r["title"], r["salary_min"], r["openings"], r["status"], r["updated_at"])
           for r in out.collect()}
    assert got["j1"] == ("A3", Decimal("5.00"), None, "closed", at(7))
    assert got["j2"] == ("B", None, 1, "active", at(0))
    assert [(r["seq"], r["reason"]) for r in refused.collect()] == [(6, "not_owner")]


def test_status_history_chains_and_ends_at_final_status(spark, sf001):
    from hirelake.sources.catalog import Catalog
    history = changes.application_status_history(spark, sf001).collect()
    final = {r["id"]: r["status"] for r in changes.set_application_status(
        spark, Catalog(spark, sf001)).collect()}
    stored = {r["id"]: r["status"] for r in Catalog(spark, sf001).table("job_applications")
              .collect()}
    by_app = {}
    for r in history:
        by_app.setdefault(r["application_id"], []).append(r)
    assert by_app
    for app, steps in by_app.items():
        steps.sort(key=lambda r: r["position"])
        assert [r["position"] for r in steps] == list(range(1, len(steps) + 1))
        assert steps[0]["from_status"] == stored[app]
        for before, after in zip(steps, steps[1:]):
            assert after["from_status"] == before["to_status"]
            assert after["changed_at"] >= before["changed_at"]
        assert steps[-1]["to_status"] == final[app]


def test_full_replay_is_consistent(spark, sf001):
    """The next snapshot keeps every key unique and every reference resolvable."""
    import tempfile

    from pyspark.sql import functions as F

    from hirelake.plans import replay
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/next"
    counts = {r["table"]: r["rows"] for r in replay.apply_change_requests(spark, sf001, out=out)
              .collect()}
    read = {name: spark.read.parquet(f"{out}/{name}") for name in counts}
    for name, key in [("companies", ["id"]), ("jobs", ["id"]), ("job_applications", ["id"]),
                      ("job_applications", ["candidate_id", "job_id"]),
                      ("company_reviews", ["company_id", "user_id"]),
                      ("candidate_skills", ["user_id", "skill_id"]),
                      ("saved_jobs", ["user_id", "job_id"]), ("payment_orders", ["order_id"])]:
        df = read[name]
        assert df.count() == df.select(*key).distinct().count(), (name, key)
    jobs = read["jobs"].select(F.col("id").alias("job_id"))
    assert read["job_applications"].join(jobs, "job_id", "left_anti").count() == 0
    companies = read["companies"].select(F.col("id").alias("company_id"))
    assert read["jobs"].join(companies, "company_id", "left_anti").count() == 0
    assert counts["rejects"] > 0
