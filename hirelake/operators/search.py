"""Search, listings and platform totals.

Optional filters are ANDed into one predicate; a filter is off only when its
parameter is None or ''.  Text filters are case-insensitive substring
matches in which % and _ keep their wildcard meaning.  Pages are a bounded
ordered take (``TakeOrderedAndProject``), so deep pages cost more but no
single task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import ordering
from hirelake.functions.text import contains_ci, is_off
from hirelake.operators.companies import directory_matches, latest_profile, with_industry_name
from hirelake.sources.catalog import catalog


def job_matches(t, search=None, location=None, industry_id=None, category_id=None,
                job_type=None, is_remote=None, experience_min=None, experience_max=None,
                salary_min=None, salary_max=None) -> DataFrame:
    """Active jobs passing every filter that is on (NULL fails an active filter)."""
    jobs = t.table("jobs").filter(F.col("status") == "active")
    cond = F.lit(True)
    if not is_off(search):
        cond = cond & (contains_ci(F.col("title"), str(search))
                       | contains_ci(F.col("description"), str(search)))
    if not is_off(location):
        cond = cond & contains_ci(F.col("location"), str(location))
    if not is_off(industry_id):
        cond = cond & (F.col("industry_id") == F.lit(int(industry_id)))
    if not is_off(category_id):
        cond = cond & (F.col("category_id") == F.lit(int(category_id)))
    if not is_off(job_type):
        cond = cond & (F.col("job_type") == F.lit(str(job_type)))
    if is_remote is True or (isinstance(is_remote, str) and is_remote.lower() == "true"):
        cond = cond & (F.col("is_remote") == F.lit(True))
    if not is_off(experience_min):
        cond = cond & (F.col("experience_min") >= F.lit(int(experience_min)))
    if not is_off(experience_max):
        cond = cond & (F.col("experience_min") <= F.lit(int(experience_max)))
    if not is_off(salary_min):
        cond = cond & (F.col("salary_max") >= F.lit(salary_min).cast("decimal(12,2)"))
    if not is_off(salary_max):
        cond = cond & (F.col("salary_min") <= F.lit(salary_max).cast("decimal(12,2)"))
    # NULL in an active filter is false, never true.
    return jobs.filter(F.coalesce(cond, F.lit(False)))


def search_jobs(spark: SparkSession, source, search=None, location=None, industry_id=None,
                category_id=None, job_type=None, is_remote=None, experience_min=None,
                experience_max=None, salary_min=None, salary_max=None,
                page: int = 1, limit: int = 20) -> DataFrame:
    """One page of active jobs matching the filters, featured first (NULL first),
    then newest, with company and industry names."""
    t = catalog(spark, source)
    matches = job_matches(t, search, location, industry_id, category_id, job_type, is_remote,
                          experience_min, experience_max, salary_min, salary_max)
    order = [F.col("is_featured").desc_nulls_first(), F.col("created_at").desc_nulls_first(),
             F.col("id").asc()]
    page_jobs = ordering.page_rows(matches, order, page, limit)
    # The page holds at most page*limit rows: broadcast its company ids to
    # filter the companies table instead of shuffling it.
    page_companies = F.broadcast(page_jobs.select(F.col("company_id").alias("_cid")).distinct())
    companies = (t.table("companies").select(F.col("id").alias("_cid"),
                                             F.col("name").alias("company_name"))
                 .join(page_companies, "_cid", "left_semi"))
    named = page_jobs.join(companies, page_jobs["company_id"] == companies["_cid"], "left")
    named = with_industry_name(named, t.table("industries"))
    return named.select("position", "id", "title", "company_name", "industry_name", "location",
                        "is_featured", "created_at")


SEARCH_JOBS_SQL = """
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY j.is_featured DESC NULLS FIRST, j.created_at DESC, j.id))::INT
           AS position, j.id, j.title, c.name AS company_name, i.name AS industry_name,
         j.location, j.is_featured, j.created_at
  FROM jobs j LEFT JOIN companies c ON c.id = j.company_id
  LEFT JOIN industries i ON i.id = j.industry_id
  WHERE j.status = 'active') WHERE position <= 20
"""


def page_totals(spark: SparkSession, source, job_filters: dict | None = None,
                company_filters: dict | None = None, limit: int = 20) -> DataFrame:
    """Unpaged match counts and page counts for a job search ('jobs') and a
    company directory query ('companies').  Counts need no joins."""
    t = catalog(spark, source)
    jobs = job_matches(t, **(job_filters or {}))
    companies = directory_matches(t, **(company_filters or {}))
    both = (jobs.select(F.lit("jobs").alias("kind"))
            .unionByName(companies.select(F.lit("companies").alias("kind"))))
    counted = both.groupBy("kind").count()
    kinds = spark.createDataFrame([("jobs",), ("companies",)], "kind string")
    totals = kinds.join(counted, "kind", "left").select(
        "kind", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("total"))
    return totals.withColumn("pages", F.ceil(F.col("total") / F.lit(int(limit))).cast("bigint"))


PAGE_TOTALS_SQL = """
SELECT 'jobs' AS kind, COUNT(*)::BIGINT total, CEIL(COUNT(*) / 20.0)::BIGINT pages
FROM jobs WHERE status = 'active'
UNION ALL
SELECT 'companies', COUNT(*)::BIGINT, CEIL(COUNT(*) / 20.0)::BIGINT FROM companies
"""


def job_details(spark: SparkSession, source) -> DataFrame:
    """Detail record of every active job with company profile and industry name;
    required_skills is always empty."""
    t = catalog(spark, source)
    jobs = t.table("jobs").filter(F.col("status") == "active")
    companies = t.table("companies").select(
        F.col("id").alias("_cid"), F.col("name").alias("company_name"),
        F.col("logo_url").alias("company_logo"), F.col("website").alias("company_website"),
        F.col("city").alias("company_city"), F.col("country").alias("company_country"))
    rows = jobs.join(companies, jobs["company_id"] == companies["_cid"], "left")
    rows = with_industry_name(rows, t.table("industries"))
    return rows.select("id", "title", "description", "requirements", "salary_min", "salary_max",
                       "company_name", "company_logo", "company_website", "company_city",
                       "company_country", "industry_name",
                       F.array().cast("array<string>").alias("required_skills"))


JOB_DETAILS_SQL = """
SELECT j.id, j.title, j.description, j.requirements, j.salary_min, j.salary_max,
       c.name AS company_name, c.logo_url AS company_logo, c.website AS company_website,
       c.city AS company_city, c.country AS company_country, i.name AS industry_name,
       []::VARCHAR[] AS required_skills
FROM jobs j LEFT JOIN companies c ON c.id = j.company_id
LEFT JOIN industries i ON i.id = j.industry_id WHERE j.status = 'active'
"""


def unified_search(spark: SparkSession, source, q: str | None = "system",
                   per_type: int = 5) -> DataFrame:
    """Up to ``per_type`` active jobs (title or description) and companies (name)
    containing ``q``, smallest ids first.  A trimmed ``q`` shorter than two
    characters gives no rows; the untrimmed text is what is matched."""
    t = catalog(spark, source)
    schema = "type string, position int, id string, name string"
    if q is None or len(str(q).strip(" ")) < 2:
        return spark.createDataFrame([], schema)
    q = str(q)
    jobs = (t.table("jobs").filter(F.col("status") == "active")
            .filter(contains_ci(F.col("title"), q) | contains_ci(F.col("description"), q))
            .select(F.lit("job").alias("type"), "id", F.col("title").alias("name")))
    companies = (t.table("companies").filter(contains_ci(F.col("name"), q))
                 .select(F.lit("company").alias("type"), "id", "name"))
    order = [F.col("id").asc()]
    return (ordering.top_rows(jobs, order, per_type)
            .unionByName(ordering.top_rows(companies, order, per_type))
            .select("type", "position", "id", "name"))


def search_candidates(spark: SparkSession, source, location=None, experience_min=None,
                      experience_max=None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of active candidates whose profile is actively looking, by
    location substring and experience bounds, most experienced (NULL) first,
    with the sorted distinct names of their skills."""
    t = catalog(spark, source)
    users = t.table("users").filter((F.col("role") == "candidate") & (F.col("status") == "active"))
    profiles = latest_profile(t.table("user_profiles"), [
        "is_actively_looking", "first_name", "location", "total_experience_years"]).filter(
        F.col("is_actively_looking") == F.lit(True))
    cond = F.lit(True)
    if not is_off(location):
        cond = cond & contains_ci(F.col("location"), str(location))
    years = F.col("total_experience_years")
    if not is_off(experience_min):
        cond = cond & (years >= F.lit(experience_min).cast("decimal(6,1)"))
    if not is_off(experience_max):
        cond = cond & (years <= F.lit(experience_max).cast("decimal(6,1)"))
    profiles = profiles.filter(F.coalesce(cond, F.lit(False))).select(
        F.col("user_id").alias("_uid"), "first_name", "location", "total_experience_years")
    found = users.join(profiles, users["id"] == profiles["_uid"], "inner")
    order = [F.col("total_experience_years").desc_nulls_first(), F.col("id").asc()]
    page_users = ordering.page_rows(found, order, page, limit)
    # Skills only for the page's users: a bounded build side.
    skill_names = t.table("skills").select(F.col("id").alias("_sid"), F.col("name").alias("_sn"))
    owned = (t.table("candidate_skills").select("user_id", "skill_id")
             .join(F.broadcast(page_users.select(F.col("id").alias("user_id"))), "user_id",
                   "left_semi")
             .join(skill_names, F.col("skill_id") == F.col("_sid"), "inner")
             .groupBy(F.col("user_id").alias("_su"))
             .agg(F.array_sort(F.collect_set("_sn")).alias("_skills")))
    out = page_users.join(owned, page_users["id"] == owned["_su"], "left")
    return out.select("position", "id", "email", "first_name", "location",
                      "total_experience_years",
                      F.coalesce(F.col("_skills"), F.array().cast("array<string>")).alias("skills"))


SEARCH_CANDIDATES_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1),
f AS (
  SELECT u.id, u.email, p.first_name, p.location, p.total_experience_years
  FROM users u JOIN p ON p.user_id = u.id
  WHERE u.role = 'candidate' AND u.status = 'active' AND p.is_actively_looking),
pg AS (SELECT * FROM (SELECT (ROW_NUMBER() OVER (ORDER BY total_experience_years DESC NULLS FIRST,
        id))::INT position, * FROM f) WHERE position <= 20),
s AS (SELECT cs.user_id, list_sort(list_distinct(list(sk.name))) names
      FROM candidate_skills cs JOIN skills sk ON sk.id = cs.skill_id GROUP BY cs.user_id)
SELECT pg.position, pg.id, pg.email, pg.first_name, pg.location, pg.total_experience_years,
       COALESCE(s.names, []::VARCHAR[]) skills
FROM pg LEFT JOIN s ON s.user_id = pg.id
"""


def search_skills(spark: SparkSession, source, category=None, search=None) -> DataFrame:
    """Active skills in a category (exact) whose name contains ``search``, by name."""
    t = catalog(spark, source)
    skills = t.table("skills").filter(F.col("is_active") == F.lit(True))
    if not is_off(category):
        skills = skills.filter(F.col("category") == F.lit(str(category)))
    if not is_off(search):
        skills = skills.filter(contains_ci(F.col("name"), str(search)))
    numbered = ordering.number_rows(skills, [F.col("name").asc_nulls_last(), F.col("id").asc()])
    return numbered.select("position", "id", "name", "category")


SEARCH_SKILLS_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY name, id))::INT AS position, id, name, category
FROM skills WHERE is_active
"""


def skill_categories(spark: SparkSession, source) -> DataFrame:
    """Distinct categories of active skills (NULL is one), ascending, NULL last."""
    t = catalog(spark, source)
    cats = t.table("skills").filter(F.col("is_active") == F.lit(True)).select("category").distinct()
    return ordering.number_rows(cats, [F.col("category").asc_nulls_last()]).select(
        "position", "category")


SKILL_CATEGORIES_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY category NULLS LAST))::INT AS position, category
FROM (SELECT DISTINCT category FROM skills WHERE is_active)
"""


def _active_in_order(rows: DataFrame) -> DataFrame:
    """Active rows by display order (NULL last), then id."""
    rows = rows.filter(F.col("is_active") == F.lit(True)).select("id", "name", "display_order")
    numbered = ordering.number_rows(
        rows, [F.col("display_order").asc_nulls_last(), F.col("id").asc()])
    return numbered.select("position", "id", "name", "display_order")


def active_industries(spark: SparkSession, source) -> DataFrame:
    """Active industries in display order."""
    return _active_in_order(catalog(spark, source).table("industries"))


def active_job_categories(spark: SparkSession, source) -> DataFrame:
    """Active job categories in display order."""
    return _active_in_order(catalog(spark, source).table("job_categories"))


ACTIVE_JOB_CATEGORIES_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY display_order NULLS LAST, id))::INT AS position, id, name,
       display_order
FROM job_categories WHERE is_active
"""


ACTIVE_INDUSTRIES_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY display_order NULLS LAST, id))::INT AS position, id, name,
       display_order
FROM industries WHERE is_active
"""


def platform_stats(spark: SparkSession, source) -> DataFrame:
    """One row: active jobs, all company rows, candidates and employers.
    One aggregate over the three tables' tagged rows (no cross join)."""
    t = catalog(spark, source)
    tagged = (t.table("jobs").select(F.lit(1).alias("_t"), F.col("status").alias("_v"))
              .unionByName(t.table("companies").select(F.lit(2).alias("_t"),
                                                       F.lit(None).cast("string").alias("_v")))
              .unionByName(t.table("users").select(F.lit(3).alias("_t"), F.col("role").alias("_v"))))
    return tagged.agg(
        F.count_if((F.col("_t") == 1) & (F.col("_v") == "active")).alias("active_jobs"),
        F.count_if(F.col("_t") == 2).alias("companies"),
        F.count_if((F.col("_t") == 3) & (F.col("_v") == "candidate")).alias("candidates"),
        F.count_if((F.col("_t") == 3) & (F.col("_v") == "employer")).alias("employers"))


PLATFORM_STATS_SQL = """
SELECT (SELECT COUNT(*) FROM jobs WHERE status = 'active')::BIGINT active_jobs,
       (SELECT COUNT(*) FROM companies)::BIGINT companies,
       (SELECT COUNT(*) FROM users WHERE role = 'candidate')::BIGINT candidates,
       (SELECT COUNT(*) FROM users WHERE role = 'employer')::BIGINT employers
"""
