"""Change replays equal applying the requests one by one in seq order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelake.operators import changes
from tests.events import at, event, events_df, table


def sequential_saved(rows):
    saved = {}
    for seq, received, _, kind, actor, target, _, _ in sorted(rows):
        if actor is None or target is None:
            continue
        if kind == "job_unsave":
            saved.pop((actor, target), None)
        elif (actor, target) not in saved:
            saved[(actor, target)] = received
    return saved


save_ops = st.lists(st.tuples(st.sampled_from(["job_save", "job_unsave"]),
                              st.sampled_from(["u1", "u2", None]),
                              st.sampled_from(["j1", "j2", "j3"])), max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=save_ops, cut=st.integers(min_value=0, max_value=25))
def test_saved_jobs_replay_and_split_law(spark, ops, cut):
    rows = [event(i + 1, kind, actor, target) for i, (kind, actor, target) in enumerate(ops)]
    # A repeated delivery (identical row) must not change anything.
    if rows:
        rows.append(rows[0])
    df = events_df(spark, rows)
    saved, rejects = changes.replay_saved_jobs(df.dropDuplicates(["seq"]))
    got = {(r["user_id"], r["job_id"]): r["saved_at"] for r in saved.collect()}
    assert got == sequential_saved(rows)
    assert rejects.count() == len({r[0] for r in rows if r[4] is None})
    # Replaying the first part, then the rest on top, gives the same pairs.
    first = sequential_saved([r for r in rows if r[0] <= cut])
    state = dict(first)
    for seq, received, _, kind, actor, target, _, _ in sorted(r for r in rows if r[0] > cut):
        if actor is None:
            continue
        if kind == "job_unsave":
            state.pop((actor, target), None)
        elif (actor, target) not in state:
            state[(actor, target)] = received
    assert state == got


def test_profile_update_replaces_listed_fields(spark):
    profiles = table(spark, "user_profiles", [
        {"id": "p1", "user_id": "u1", "first_name": "Old", "headline": "Keep?",
         "resume_url": "r1", "profile_completion": 80, "created_at": at(0), "updated_at": at(0)},
        {"id": "p2", "user_id": "u2", "first_name": "Untouched", "created_at": at(0),
         "updated_at": at(0)},
    ])
    rows = [
        event(1, "profile_update", "u1", body={"first_name": "First", "expected_salary": "900000"}),
        # Last write wins: headline missing -> NULL, blank date -> NULL, blank template -> modern.
        event(2, "profile_update", "u1", body={"first_name": " Ravi ", "date_of_birth": "",
                                               "notice_period_days": "abc",
                                               "is_actively_looking": "true",
                                               "resume_template": ""}),
        event(3, "profile_update", "u3", body={"last_name": "New", "date_of_birth": "1990-02-03",
                                               "resume_template": "classic"}),
        event(4, "profile_update", None, body={"first_name": "Nobody"}),
    ]
    out, rejects = changes.replay_profile_updates(profiles, events_df(spark, rows))
    got = {r["user_id"]: r for r in out.collect()}
    assert set(got) == {"u1", "u2", "u3"}
    u1 = got["u1"]
    assert (u1["first_name"], u1["headline"], u1["date_of_birth"], u1["notice_period_days"],
            u1["is_actively_looking"], u1["resume_template"], u1["expected_salary"]) == (
        " Ravi ", None, None, None, True, "modern", None)
    assert (u1["id"], u1["resume_url"], u1["profile_completion"], u1["updated_at"]) == (
        "p1", "r1", 80, at(2))
    assert got["u2"]["first_name"] == "Untouched"
    assert got["u3"]["id"] is None and got["u3"]["date_of_birth"] == dt.date(1990, 2, 3)
    assert got["u3"]["resume_template"] == "classic"
    assert rejects.count() == 1


def test_skill_changes_last_event_decides(spark):
    owned = table(spark, "candidate_skills", [
        {"id": "s1", "user_id": "u1", "skill_id": 1, "proficiency_level": "expert",
         "years_of_experience": Decimal("3.0"), "created_at": at(0)},
        {"id": "s2", "user_id": "u1", "skill_id": 2, "proficiency_level": "beginner",
         "created_at": at(0)},
    ])
    skills = table(spark, "skills", [{"id": i, "name": f"S{i}", "is_active": True,
                                       "created_at": at(0)} for i in (1, 2, 3)])
    rows = [
        event(1, "skill_change", "u1", body={"op": "upsert", "skill_id": "1",
                                             "proficiency_level": "", "years_of_experience": "x"}),
        event(2, "skill_change", "u1", body={"op": "delete", "skill_id": "2"}),
        event(3, "skill_change", "u1", body={"op": "upsert", "skill_id": "3",
                                             "years_of_experience": "2.5"}),
        event(4, "skill_change", "u1", body={"op": "upsert", "skill_id": "99"}),
        event(5, "skill_change", "u1", body={"op": "upsert", "skill_id": "two"}),
        event(6, "skill_change", "u2", body={"op": "delete", "skill_id": "3"}),
    ]
    out, rejects = changes.replay_skill_changes(owned, skills, events_df(spark, rows))
    got = {(r["user_id"], r["skill_id"]): r for r in out.collect()}
    assert set(got) == {("u1", 1), ("u1", 3)}
    assert got[("u1", 1)]["id"] == "s1" and got[("u1", 1)]["proficiency_level"] == "intermediate"
    assert float(got[("u1", 1)]["years_of_experience"]) == 0.0
    assert float(got[("u1", 3)]["years_of_experience"]) == 2.5
    assert sorted(r["reason"] for r in rejects.collect()) == ["unknown_skill", "unknown_skill"]


def test_application_submits_first_wins(spark):
    jobs = table(spark, "jobs", [{"id": "j1", "company_id": "c1", "title": "A", "status": "closed",
                                  "created_at": at(0), "updated_at": at(0)}])
    apps = table(spark, "job_applications", [
        {"id": "a0", "candidate_id": "u0", "job_id": "j1", "status": "hired",
         "applied_at": at(0), "updated_at": at(0)}])
    rows = [
        event(1, "application_submit", "u1", "j1", {"cover_letter": "hi"}),
        event(2, "application_submit", "u1", "j1", {"cover_letter": "again"}),
        event(3, "application_submit", "u0", "j1"),
        event(4, "application_submit", "u2", "nope"),
    ]
    out, rejects = changes.replay_application_submits(apps, jobs, events_df(spark, rows))
    got = {(r["candidate_id"], r["job_id"]): r for r in out.collect()}
    assert set(got) == {("u0", "j1"), ("u1", "j1")}
    assert got[("u1", "j1")]["cover_letter"] == "hi" and got[("u1", "j1")]["status"] == "applied"
    assert sorted((r["seq"], r["reason"]) for r in rejects.collect()) == [
        (2, "duplicate"), (3, "duplicate"), (4, "unknown_job")]


def test_company_changes_create_then_update(spark):
    companies = table(spark, "companies", [
        {"id": "c2", "owner_id": "e1", "name": "Second", "created_at": at(0), "updated_at": at(0)},
        {"id": "c1", "owner_id": "e1", "name": "First", "created_at": at(0), "updated_at": at(0)},
    ])
    rows = [
        event(1, "company_update", "e1", body={"name": "Renamed", "city": "", "state": "KA"}),
        event(2, "company_update", "e9", body={"name": "Created", "city": "Pune",
                                               "country": " "}),
        event(3, "company_update", "e9", body={"name": "Created2", "location": "",
                                               "city": "Pune", "state": "MH",
                                               "country": "Valdoria"}),
    ]
    out, _ = changes.replay_company_changes(companies, events_df(spark, rows))
    got = {r["id"]: r for r in out.collect()}
    assert got["c1"]["name"] == "Renamed" and got["c1"]["location"] == "KA"
    assert got["c1"]["country"] == "India" and got["c1"]["city"] == ""
    assert got["c2"]["name"] == "Second"
    new = [r for r in got.values() if r["owner_id"] == "e9"]
    assert len(new) == 1 and new[0]["name"] == "Created2"
    assert new[0]["location"] == "Pune, MH, Valdoria" and new[0]["is_active"] is True
    assert new[0]["is_verified"] is False
