"""Requests for resume sections and legacy backfills, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hirelake.operators import backfill, sections
from hirelake.sources import schemas
from tests.events import at, table

NAMES = {"experience": "company_name", "education": "institution", "certifications": "name",
         "languages": "language", "projects": "project_name"}


def section_tables(spark, rows=()):
    """The three section tables from (section, id, user_id, name)."""
    by_table = {name: [] for name in sections.SECTION_TABLES}
    for section, key, user, name in rows:
        by_table[sections.SECTIONS[section].table].append(
            {"id": key, "section": section, "user_id": user, NAMES[section]: name, "created_at": at(0)})
    return {name: table(spark, name, found) for name, found in by_table.items()}


def requests(spark, rows):
    """(seq, section, op, actor, target, body) as the log holds them."""
    return spark.createDataFrame([(seq, at(seq), section, op, actor, target, body)
                                  for seq, section, op, actor, target, body in rows], schemas.ddl("section_events"))


def one_by_one(rows, log):
    """What a replay of one request after the other leaves: rows and rejected seqs."""
    held = {(sections.SECTIONS[s].table, key): (s, user, name) for s, key, user, name in rows}
    rejected = set()
    for seq, section, op, actor, target, body in log:
        if section not in NAMES or op not in ("create", "update", "delete"):
            rejected.add(seq)
            continue
        place = sections.SECTIONS[section].table, target
        name = body.get(NAMES[section])
        if section == "education":
            name = name or body.get("university_college")
        bad = name is None or (name == "" and section != "experience") or (section == "languages" and any(
            row == ("languages", actor, name) for key, row in held.items() if key != place))
        if op == "create":
            if actor is None or target is None or place in held or bad:
                rejected.add(seq)
            else:
                held[place] = section, actor, name
        elif place in held and actor is not None and held[place][:2] == (section, actor):
            if op == "delete":
                del held[place]
            elif bad:
                rejected.add(seq)
            else:
                held[place] = section, actor, name
    return sorted((s, key, user, name) for (_, key), (s, user, name) in held.items()), rejected


def made_up_log(rng, groups=150, length=14):
    """Stored rows and requests of many small groups of users, who often get in each other's way."""
    stored, log = [], []
    for group in range(groups):
        users = [f"u{group}-{i}" for i in range(2)]
        ids = [f"r{group}-{i}" for i in range(3)]
        section = rng.choice(list(NAMES))
        if rng.random() < 0.6:
            stored.append(("languages" if group % 2 else section, ids[0], users[0], "Hindi"))
        for _ in range(length):
            kind = "languages" if rng.random() < 0.6 else section
            body = {NAMES[kind]: rng.choice(["Hindi", "Tamil", "Urdu", ""])} if rng.random() < 0.95 else {}
            log.append([kind if rng.random() < 0.98 else "awards", rng.choice(["create", "create", "update", "delete"]),
                        rng.choice([*users, users[0], None] if rng.random() < 0.1 else users), rng.choice(ids), body])
    rng.shuffle(log)
    return stored, [(seq + 1, *request) for seq, request in enumerate(log)]


def test_requests_equal_a_replay_one_by_one(spark):
    stored, log = made_up_log(random.Random(1))
    want, rejected = one_by_one(stored, log)
    after, rejects = sections.replay_section_changes(section_tables(spark, stored), requests(spark, log + log[::7]))
    assert sorted(map(tuple, sections.section_rows(after).collect())) == want
    assert {row.seq for row in rejects.collect()} == rejected


def test_a_log_can_be_cut_anywhere(spark, tmp_path):
    stored, log = made_up_log(random.Random(2), groups=60)
    want, _ = one_by_one(stored, log)
    tables = section_tables(spark, stored)
    for number, part in enumerate((log[:300], log[300:301], log[301:])):
        rows = sections.apply_section_changes(spark, {**tables, "section_events": requests(spark, part)},
                                              out=str(tmp_path / str(number)))
        tables = {name: spark.read.parquet(str(tmp_path / str(number) / name)) for name in tables}
    assert sorted(map(tuple, rows.collect())) == want


def test_stored_values(spark):
    tables = section_tables(spark, [("experience", "x1", "u1", "Old"), ("certifications", "c1", "u1", "AWS"),
                                    ("languages", "l1", "u1", "Hindi"), ("projects", "p1", "u2", "Site")])
    after, _ = sections.replay_section_changes(tables, requests(spark, [
        (1, "education", "create", "u1", "e1", {"university_college": "IIT", "institution": "", "passing_year": "2014",
                                                "end_year": "", "percentage_cgpa": "8.1", "highest_qualification": "BTech"}),
        (2, "experience", "update", "u1", "x1", {"company_name": "", "start_date": "", "end_date": "2020-01-31", "is_current": "true"}),
        (3, "certifications", "update", "u1", "c1", {"name": "GCP", "issue_date": "soon", "credential_url": ""}),
        (4, "languages", "delete", "u1", "l1", {}),
        (5, "languages", "create", "u1", "l2", {"language": "Hindi", "proficiency_level": ""}),
        (6, "projects", "delete", "u1", "p1", {}),
    ]))
    rows = {row.id: row for name in sections.SECTION_TABLES for row in after[name].collect()}
    assert set(rows) == {"e1", "x1", "c1", "l2", "p1"}
    e, x, c, l = rows["e1"], rows["x1"], rows["c1"], rows["l2"]
    assert (e.user_id, e.institution, e.university_college, e.end_year, e.passing_year, e.grade, e.percentage_cgpa,
            e.degree, e.created_at) == ("u1", "IIT", "IIT", 2014, 2014, "8.1", "8.1", "BTech", at(1))
    assert (x.company_name, x.start_date, x.end_date, x.is_current, x.created_at, x.updated_at) == (
        "", None, dt.date(2020, 1, 31), True, at(0), at(2))
    assert (c.section, c.name, c.issue_date, c.credential_url, c.updated_at) == ("certifications", "GCP", None, None, at(3))
    assert (l.section, l.language, l.proficiency_level, l.created_at) == ("languages", "Hindi", None, at(5))


EDU_FIELDS = ("institution string, degree string, field_of_study string, start_year int, "
              "end_year int, is_current boolean, grade string, highest_qualification string, "
              "university_college string, passing_year int, percentage_cgpa string")


LEGACY_EDU = ("id string, user_id string, candidate_id string, " + EDU_FIELDS
              + ", institution_name string, start_date date, end_date date, "
                "is_currently_studying boolean, grade_percentage decimal(5,2)")


def test_backfill_education_reads_old_values(spark):
    df = spark.createDataFrame([
        # id, user_id, candidate_id, institution, degree, field, start_year, end_year,
        # is_current, grade, highest_qualification, university_college, passing_year,
        # percentage_cgpa, then the legacy columns
        ("e1", None, "c1", None, "MSc", None, None, None, None, None, None, None, None, None,
         "Old College", dt.date(2015, 7, 1), dt.date(2017, 6, 1), True, Decimal("72.50")),
        ("e2", "u2", None, "Kept", "BA", None, 2001, 2004, False, "A", "BA", "Kept", 2004, "A",
         "Ignored", None, None, None, None),
    ], LEGACY_EDU)
    got = {r["id"]: r for r in backfill.backfill_education(df).collect()}
    e1 = got["e1"]
    assert (e1["user_id"], e1["institution"], e1["university_college"], e1["highest_qualification"],
            e1["start_year"], e1["end_year"], e1["passing_year"], e1["is_current"], e1["grade"],
            e1["percentage_cgpa"]) == ("c1", "Old College", "Old College", "MSc", 2015, 2017, 2017,
                                       True, "72.50", "72.50")
    assert got["e2"]["institution"] == "Kept" and got["e2"]["user_id"] == "u2"


def test_backfill_skills_and_certifications(spark):
    skills = spark.createDataFrame([
        ("s1", None, "c1", 5, None, at(1)), ("s2", "u2", None, 6, at(0), at(5))],
        "id string, user_id string, candidate_id string, skill_id int, created_at timestamp, "
        "added_at timestamp")
    got = {r["id"]: (r["user_id"], r["created_at"]) for r in
           backfill.backfill_skills_and_certifications(skills, "skills", at(99)).collect()}
    assert got == {"s1": ("c1", at(1)), "s2": ("u2", at(0))}
    certs = spark.createDataFrame([
        ("k1", None, "c1", None, "AWS", None, None), ("k2", "u2", None, "GCP", None, at(3), None)],
        "id string, user_id string, candidate_id string, name string, "
        "certification_name string, created_at timestamp, updated_at timestamp")
    got = {r["id"]: (r["user_id"], r["name"], r["updated_at"]) for r in
           backfill.backfill_skills_and_certifications(certs, "certifications", at(99)).collect()}
    assert got == {"k1": ("c1", "AWS", at(99)), "k2": ("u2", "GCP", at(3))}
