"""Each query against its reference SQL over the same sf0.01 tables in DuckDB."""

from __future__ import annotations

import pytest

from hirelake.operators import (accounts, backfill, billing, candidates, changes, companies,
                                dashboards, insights, integrity, search, views)
from hirelake.plans import intake
from hirelake.streaming import intake as stream_intake
from hirelake.streaming import job_views as stream_views
from tests.oracle import assert_same, duck

CASES = {
    "company_rating_summary": (companies.company_rating_summary,
                               companies.COMPANY_RATING_SUMMARY_SQL),
    "top_rated_companies": (companies.top_rated_companies, companies.TOP_RATED_COMPANIES_SQL),
    "company_directory": (companies.company_directory, companies.COMPANY_DIRECTORY_SQL),
    "company_details": (companies.company_details, companies.COMPANY_DETAILS_SQL),
    "public_reviews": (companies.public_reviews, companies.PUBLIC_REVIEWS_SQL),
    "owner_companies": (companies.owner_companies, companies.OWNER_COMPANIES_SQL),
    "hiring_funnel": (companies.hiring_funnel, companies.HIRING_FUNNEL_SQL),
    "moderation_queue": (companies.moderation_queue, companies.MODERATION_QUEUE_SQL),
    "search_jobs": (search.search_jobs, search.SEARCH_JOBS_SQL),
    "page_totals": (search.page_totals, search.PAGE_TOTALS_SQL),
    "job_details": (search.job_details, search.JOB_DETAILS_SQL),
    "search_candidates": (search.search_candidates, search.SEARCH_CANDIDATES_SQL),
    "search_skills": (search.search_skills, search.SEARCH_SKILLS_SQL),
    "skill_categories": (search.skill_categories, search.SKILL_CATEGORIES_SQL),
    "active_industries": (search.active_industries, search.ACTIVE_INDUSTRIES_SQL),
    "active_job_categories": (search.active_job_categories, search.ACTIVE_JOB_CATEGORIES_SQL),
    "candidate_sections": (candidates.candidate_sections, candidates.CANDIDATE_SECTIONS_SQL),
    "platform_stats": (search.platform_stats, search.PLATFORM_STATS_SQL),
    "candidate_profiles": (candidates.candidate_profiles, candidates.CANDIDATE_PROFILES_SQL),
    "candidate_skill_list": (candidates.candidate_skill_list,
                             candidates.CANDIDATE_SKILL_LIST_SQL),
    "experience_section": (candidates.experience_section, candidates.EXPERIENCE_SECTION_SQL),
    "candidate_applications": (candidates.candidate_applications,
                               candidates.CANDIDATE_APPLICATIONS_SQL),
    "account_directory": (candidates.account_directory, candidates.ACCOUNT_DIRECTORY_SQL),
    "employer_jobs": (candidates.employer_jobs, candidates.EMPLOYER_JOBS_SQL),
    "applicant_inbox": (candidates.applicant_inbox, candidates.APPLICANT_INBOX_SQL),
    "apply_saved_job_changes": (changes.apply_saved_job_changes,
                                changes.APPLY_SAVED_JOB_CHANGES_SQL),
    "scope_to_roles": (changes.scope_to_roles, changes.SCOPE_TO_ROLES_SQL),
    "price_orders": (billing.price_orders, billing.PRICE_ORDERS_SQL),
    "payment_history": (billing.payment_history, billing.PAYMENT_HISTORY_SQL),
    "job_view_counts": (views.job_view_counts, views.JOB_VIEW_COUNTS_SQL),
    "daily_job_views": (views.daily_job_views, views.DAILY_JOB_VIEWS_SQL),
    "job_popularity": (views.job_popularity, views.JOB_POPULARITY_SQL),
    "screen_signups": (accounts.screen_signups, accounts.SCREEN_SIGNUPS_SQL),
    "backfill_company_city": (backfill.backfill_company_city, backfill.BACKFILL_COMPANY_CITY_SQL),
    "backfill_experience": (backfill.backfill_experience, backfill.BACKFILL_EXPERIENCE_SQL),
    "backfill_education": (backfill.write_education_backfill, backfill.BACKFILL_EDUCATION_SQL),
    "signup_retention": (insights.signup_retention, insights.SIGNUP_RETENTION_SQL),
    "integrity_report": (integrity.integrity_report, integrity.INTEGRITY_REPORT_SQL),
    "event_log_intake": (intake.event_log_intake, intake.EVENT_LOG_INTAKE_SQL),
    "stream_event_intake": (stream_intake.stream_event_intake, intake.EVENT_LOG_INTAKE_SQL),
    "stream_job_views": (stream_views.stream_job_views, stream_views.STREAM_JOB_VIEWS_SQL),
    "build_resumes": (candidates.build_resumes, candidates.BUILD_RESUMES_SQL),
    "company_pages": (companies.company_pages, companies.COMPANY_PAGES_SQL),
    "employer_dashboards": (dashboards.employer_dashboards, dashboards.EMPLOYER_DASHBOARDS_SQL),
    "candidate_dashboards": (dashboards.candidate_dashboards,
                             dashboards.CANDIDATE_DASHBOARDS_SQL),
    "saved_job_list": (views.saved_job_list, views.SAVED_JOB_LIST_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), con, sql)


@pytest.mark.parametrize("name", ["company_rating_summary", "public_reviews",
                                  "candidate_dashboards", "employer_dashboards", "integrity_report",
                                  "search_candidates", "screen_signups"])
def test_runs_on_odd_rows(spark, odd_dir, name):
    """The small copy with NULLs, repeated rows and repeated keys runs through."""
    modules = [companies, search, accounts, integrity]
    query = next(getattr(m, name) for m in [*modules, dashboards] if hasattr(m, name))
    query(spark, odd_dir).collect()


def test_utc_days_do_not_follow_the_session_zone(spark, sf001, con):
    """Days are UTC dates even when the session runs in another time zone."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(views.daily_job_views(spark, sf001), con, views.DAILY_JOB_VIEWS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


FILTERED_JOBS_SQL = """
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY j.is_featured DESC NULLS FIRST, j.created_at DESC, j.id))::INT
           AS position, j.id, j.title, c.name AS company_name, i.name AS industry_name,
         j.location, j.is_featured, j.created_at
  FROM jobs j LEFT JOIN companies c ON c.id = j.company_id
  LEFT JOIN industries i ON i.id = j.industry_id
  WHERE j.status = 'active'
    AND (j.title ILIKE '%a_n%' OR j.description ILIKE '%a_n%')
    AND j.location ILIKE '%a%'
    AND j.experience_min BETWEEN 0 AND 8
    AND j.salary_max >= 300000 AND j.salary_min <= 2500000)
WHERE position BETWEEN 6 AND 10
"""

REMOTE_JOBS_SQL = """
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY j.is_featured DESC NULLS FIRST, j.created_at DESC, j.id))::INT
           AS position, j.id, j.title, c.name AS company_name, i.name AS industry_name,
         j.location, j.is_featured, j.created_at
  FROM jobs j LEFT JOIN companies c ON c.id = j.company_id
  LEFT JOIN industries i ON i.id = j.industry_id
  WHERE j.status = 'active' AND j.location ILIKE '%a%' AND j.is_remote = true)
WHERE position <= 20
"""


def test_search_jobs_filters(spark, sf001, con):
    got = search.search_jobs(spark, sf001, search="a_n", location="a", experience_min=0,
                             experience_max=8, salary_min=300000, salary_max=2500000,
                             page=2, limit=5)
    assert got.count() == 5
    assert_same(got, con, FILTERED_JOBS_SQL)
    remote = search.search_jobs(spark, sf001, location="a", is_remote=True)
    assert remote.count() > 0
    assert_same(remote, con, REMOTE_JOBS_SQL)


def test_search_text_is_a_pattern(spark):
    from hirelake.functions.text import like_pattern
    assert like_pattern("50%_off") == "50%_off"
    assert like_pattern(r"a\%b") == r"a\%b"          # an escaped % stays literal
    assert like_pattern(r"c\+\+") == "c++"           # a backslash before a plain character
    df = spark.createDataFrame([("C++ developer",), ("100% remote",), ("plain",)], "t string")
    from hirelake.functions.text import contains_ci
    assert [r["t"] for r in df.filter(contains_ci(df["t"], r"c\+\+")).collect()] == [
        "C++ developer"]
    assert [r["t"] for r in df.filter(contains_ci(df["t"], r"0\%")).collect()] == ["100% remote"]


def test_company_directory_filters(spark, sf001, con):
    got = companies.company_directory(spark, sf001, search="a", industry_id=14, page=1, limit=50)
    sql = companies.COMPANY_DIRECTORY_SQL.replace(
        "LEFT JOIN industries i ON i.id = c.industry_id)",
        "LEFT JOIN industries i ON i.id = c.industry_id WHERE c.name ILIKE '%a%' "
        "AND c.industry_id = 14)").replace("WHERE position <= 20", "WHERE position <= 50")
    assert got.count() > 0
    assert_same(got, con, sql)


def test_search_candidates_bounds(spark, sf001, con):
    got = search.search_candidates(spark, sf001, location="a", experience_min="2",
                                   experience_max="10", page=1, limit=50)
    sql = search.SEARCH_CANDIDATES_SQL.replace(
        "AND p.is_actively_looking)",
        "AND p.is_actively_looking AND p.location ILIKE '%a%' "
        "AND p.total_experience_years BETWEEN 2 AND 10)").replace(
        "WHERE position <= 20", "WHERE position <= 50")
    assert got.count() > 0
    assert_same(got, con, sql)


def test_applicant_inbox_status_filter_page_two(spark, sf001, con):
    got = candidates.applicant_inbox(spark, sf001, status="reviewing", page=2, limit=3)
    sql = candidates.APPLICANT_INBOX_SQL.replace(
        "JOIN users u ON u.id = a.candidate_id)",
        "JOIN users u ON u.id = a.candidate_id WHERE a.status = 'reviewing')").replace(
        "WHERE r.position <= 20", "WHERE r.position BETWEEN 4 AND 6")
    assert got.count() > 0
    assert_same(got, con, sql)


def test_moderation_queue_all_statuses(spark, sf001, con):
    sql = companies.MODERATION_QUEUE_SQL.replace("WHERE r.status = 'pending'", "")
    assert_same(companies.moderation_queue(spark, sf001, status="all"), con, sql)


def test_search_skills_category_and_text(spark, sf001, con):
    got = search.search_skills(spark, sf001, category="Data", search="a")
    sql = search.SEARCH_SKILLS_SQL.replace(
        "WHERE is_active", "WHERE is_active AND category = 'Data' AND name ILIKE '%a%'")
    assert got.count() > 0
    assert_same(got, con, sql)


def test_job_popularity_window(spark, sf001, con):
    got = views.job_popularity(spark, sf001, k=10, start="2025-06-01 00:00:00",
                               until="2026-01-01 00:00:00")
    sql = views.JOB_POPULARITY_SQL.replace(
        "WHERE kind = 'job_view'",
        "WHERE kind = 'job_view' AND received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' "
        "AND received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'").replace("LIMIT 20", "LIMIT 10")
    assert got.count() == 10
    assert_same(got, con, sql)


def test_payment_history_short(spark, sf001, con):
    sql = billing.PAYMENT_HISTORY_SQL.replace("WHERE position <= 50", "WHERE position <= 1")
    assert_same(billing.payment_history(spark, sf001, n=1), con, sql)


UNIFIED_SQL = """
SELECT * FROM (
  SELECT 'job' AS type, (ROW_NUMBER() OVER (ORDER BY id))::INT AS position, id, title AS name
  FROM jobs WHERE status = 'active' AND (title ILIKE '%an %' OR description ILIKE '%an %')
  UNION ALL
  SELECT 'company', (ROW_NUMBER() OVER (ORDER BY id))::INT, id, name FROM companies
  WHERE name ILIKE '%an %')
WHERE position <= 5
"""


def test_unified_search_with_text(spark, sf001, con):
    got = search.unified_search(spark, sf001, q="an ")       # untrimmed text is matched
    assert got.count() > 0
    assert_same(got, con, UNIFIED_SQL)
    assert search.unified_search(spark, sf001, q=" a ").count() == 0    # under two characters


def test_page_totals_with_filters(spark, sf001, con):
    got = search.page_totals(spark, sf001, job_filters={"search": "an", "is_remote": True},
                             company_filters={"industry_id": 14}, limit=3)
    sql = """
    SELECT 'jobs' AS kind, COUNT(*)::BIGINT total, CEIL(COUNT(*) / 3.0)::BIGINT pages FROM jobs
    WHERE status = 'active' AND (title ILIKE '%an%' OR description ILIKE '%an%') AND is_remote
    UNION ALL
    SELECT 'companies', COUNT(*)::BIGINT, CEIL(COUNT(*) / 3.0)::BIGINT FROM companies
    WHERE industry_id = 14
    """
    assert_same(got, con, sql)
