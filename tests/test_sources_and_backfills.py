"""Round trips, laws and accuracy bounds for jobs without a fixed reference query."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelake.operators import backfill, views
from hirelake.sources import schemas, snapshots
from hirelake.sources.catalog import Catalog
from tests.events import at, table


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_snapshots_round_trip(spark, sf001):
    out = os.path.join(_scratch(), "snap")
    stats = {r["table"]: r for r in snapshots.load_snapshots(spark, sf001, out=out).collect()}
    assert set(stats) == set(schemas.SNAPSHOT_TABLES)
    for name in schemas.SNAPSHOT_TABLES:
        original = spark.read.parquet(f"{sf001}/{name}.parquet")
        copy = spark.read.parquet(f"{out}/{name}")
        assert stats[name]["rows"] == original.count() == copy.count()
        assert copy.exceptAll(original.select(*copy.columns)).count() == 0
        assert stats[name]["distinct_ids"] + stats[name]["null_ids"] <= stats[name]["rows"]


def test_load_snapshots_rejects_bad_types(spark):
    folder = _scratch()
    spark.createDataFrame([(1, "x")], "id int, name string").write.parquet(
        f"{folder}/industries.parquet")
    with pytest.raises(snapshots.SchemaMismatch):
        snapshots.load_snapshots(spark, folder, out=os.path.join(folder, "out"),
                                 tables=["industries"])


def test_export_keeps_null_fields(spark):
    df = spark.createDataFrame([("a", None), ("b", 2)], "id string, n int")
    path = os.path.join(_scratch(), "export")
    snapshots.export_results(df, path)
    docs = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    assert sorted(docs, key=lambda d: d["id"]) == [{"id": "a", "n": None}, {"id": "b", "n": 2}]
    with pytest.raises(Exception):
        snapshots.export_results(df, path)     # never overwrites


def test_conform_laws(spark, sf001):
    jobs = Catalog(spark, sf001).table("jobs")
    assert jobs.exceptAll(snapshots.conform(jobs, "jobs")).count() == 0
    older = jobs.withColumnsRenamed({
        "job_type": "employment_type", "openings": "number_of_positions", "views": "view_count",
        "expires_at": "closed_at", "requirements": "qualification_required",
        "experience_min": "experience_required"}).drop("experience_max")
    conformed = snapshots.conform(older, "jobs")
    assert conformed.columns == jobs.columns
    assert (conformed.drop("experience_max")
            .exceptAll(jobs.drop("experience_max")).count()) == 0
    assert conformed.filter(~F.col("experience_max").eqNullSafe(F.col("experience_min"))
                            ).count() == 0
    companies = Catalog(spark, sf001).table("companies")
    renamed = companies.withColumnsRenamed({"owner_id": "user_id", "name": "company_name"})
    assert snapshots.conform(renamed, "companies").exceptAll(companies).count() == 0


def test_approx_viewers_within_bound(spark, sf001):
    approx = {r["job_id"]: r["viewers"] for r in views.approx_job_viewers(spark, sf001).collect()}
    exact = {r["job_id"]: r["n"] for r in Catalog(spark, sf001).table("api_events")
             .filter((F.col("kind") == "job_view") & F.col("actor_id").isNotNull())
             .groupBy(F.col("target_id").alias("job_id"))
             .agg(F.countDistinct("actor_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for job, n in exact.items():
        assert abs(approx[job] - n) <= max(1, 0.06 * n)


def test_backfills_are_idempotent(spark):
    companies = table(spark, "companies", [
        {"id": "c1", "owner_id": "o", "name": "A", "location": "Pune, MH",
         "created_at": at(0), "updated_at": at(0)},
        {"id": "c2", "owner_id": "o", "name": "B", "location": ",KA", "country": "Valdoria",
         "created_at": at(0), "updated_at": at(0)},
        {"id": "c3", "owner_id": "o", "name": "C", "location": None, "city": "Kept",
         "created_at": at(0), "updated_at": at(0)}])
    once = backfill.fill_company_city(companies)
    got = {r["id"]: (r["city"], r["country"]) for r in once.collect()}
    assert got == {"c1": ("Pune", "India"), "c2": (None, "Valdoria"), "c3": ("Kept", "India")}
    assert backfill.fill_company_city(once).exceptAll(once).count() == 0
    exp = table(spark, "candidate_experience", [
        {"id": "x1", "candidate_id": "u1", "is_currently_working": True, "created_at": at(0),
         "updated_at": at(0)},
        {"id": "x2", "user_id": "u2", "candidate_id": "u9", "is_current": False,
         "is_currently_working": True, "created_at": at(0), "updated_at": at(0)}])
    filled = backfill.fill_experience(exp)
    assert {r["id"]: (r["user_id"], r["is_current"]) for r in filled.collect()} == {
        "x1": ("u1", True), "x2": ("u2", False)}
    assert backfill.fill_experience(filled).exceptAll(filled).count() == 0


def test_import_legacy_profiles(spark):
    profiles = table(spark, "user_profiles", [
        {"id": "p1", "user_id": "u1", "summary": "mine", "created_at": at(0), "updated_at": at(0)}])
    legacy = spark.createDataFrame(
        [("u1", "ignored", "111", 5, 1), ("u2", "bio two", "222", 30, 2),
         ("u2", "later row", "333", 60, 3)],
        "user_id string, bio string, phone_number string, expected_notice_period int, o int")
    merged = backfill.import_legacy(profiles, legacy, order_column="o")
    got = {r["user_id"]: (r["summary"], r["phone"], r["notice_period_days"],
                          r["is_actively_looking"]) for r in merged.collect()}
    assert got == {"u1": ("mine", None, None, None), "u2": ("bio two", "222", 30, True)}


def test_cascade_delete_law(spark, sf001):
    t = Catalog(spark, sf001)
    victims = t.table("companies").limit(5).select("id").unionByName(
        spark.createDataFrame([("no-such-company",)], "id string"))
    remaining, refused = backfill.cascade(t, "companies", victims)
    assert refused.count() == 0
    gone = {r["id"] for r in victims.collect()}
    assert remaining["companies"].filter(F.col("id").isin(*gone)).count() == 0
    assert remaining["jobs"].filter(F.col("company_id").isin(*gone)).count() == 0
    assert remaining["company_reviews"].filter(F.col("company_id").isin(*gone)).count() == 0
    kept_jobs = remaining["jobs"].select(F.col("id").alias("job_id"))
    assert remaining["job_applications"].join(kept_jobs, "job_id", "left_anti").count() == 0
    before = t.table("companies").count()
    assert remaining["companies"].count() == before - 5


def test_erasing_accounts(spark):
    users = [{"id": key, "status": "active" if key == "stays" else "inactive"}
             for key in ("stays", "goes", "owner", "buyer", "both")]
    person = [{"id": f"r-{u['id']}", "user_id": u["id"]} for u in users]
    # Older rows name their owner as candidate only; a row of nobody stays.
    section = person + [{"id": "old", "candidate_id": "goes"}, {"id": "mixed", "user_id": "stays", "candidate_id": "goes"},
                        {"id": "nobody"}]
    rows = {"users": users, "user_profiles": person, "company_reviews": person, "candidate_skills": person + person[:1],
            "job_applications": [{"id": "a1", "candidate_id": "goes"}, {"id": "a2", "candidate_id": "buyer"}],
            "candidate_experience": section, "candidate_education": section, "resume_entries": section,
            "companies": [{"id": "c1", "owner_id": "owner"}, {"id": "c2", "owner_id": "both"}],
            "payment_orders": [{"id": "o1", "user_id": "buyer"}, {"id": "o2", "user_id": "both"}]}
    source = {name: table(spark, name, made) for name, made in rows.items()}
    out = _scratch() + "/1"
    counts = {r.table: (r.removed, r.remaining) for r in backfill.erase_accounts(spark, source, out=out).collect()}
    assert counts == {"users": (1, 4), "user_profiles": (1, 4), "company_reviews": (1, 4), "candidate_skills": (1, 5),
                      "job_applications": (1, 1), "candidate_experience": (2, 6), "candidate_education": (2, 6),
                      "resume_entries": (2, 6)}
    assert sorted(map(tuple, spark.read.parquet(out + "/refused").collect())) == [
        ("both", "companies"), ("both", "payment_orders"), ("buyer", "payment_orders"), ("owner", "companies")]
    after = {**source, **{name: spark.read.parquet(f"{out}/{name}") for name in counts}}
    assert {r.removed for r in backfill.erase_accounts(spark, after).collect()} == {0}


def test_conformed_tables_keep_their_values(spark, sf001):
    t = Catalog(spark, sf001)
    written = snapshots.conform_schema(spark, t.table("jobs"), t.table("companies").withColumnRenamed("name", "company_name"))
    for name, df in zip(("jobs", "companies"), written):
        assert df.columns == schemas.columns(name) and df.exceptAll(t.table(name)).count() == 0


def test_command_line_runs_a_job(spark, sf001, capsys):
    from hirelake.__main__ import jobs, main
    assert {"top_rated_companies", "settle_payments", "stream_job_views"} <= set(jobs())
    out = os.path.join(_scratch(), "top")
    assert main(["top_rated_companies", sf001, "--out", out], spark=spark) == 0
    docs = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert sorted(d["position"] for d in docs) == list(range(1, 9))
    assert main(["--list"], spark=spark) == 0
    assert "build_resumes" in capsys.readouterr().out
