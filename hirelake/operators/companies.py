"""Company ratings, rankings, directory, detail pages and moderation views.

Ratings are always computed live from approved reviews; the stored
``average_rating``/``total_reviews`` columns of ``companies`` are stale and
never read.  Child tables (jobs, reviews) are aggregated to one row per
company *before* joining, so a hot company is reduced by partial aggregation
on the map side and joins stay one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import ordering
from hirelake.functions.text import contains_ci, is_off
from hirelake.sources.catalog import catalog

SUB_RATINGS = ["work_culture", "salary_benefits", "career_growth", "management",
               "work_life_balance"]


def rating_totals(reviews: DataFrame) -> DataFrame:
    """Per company: sum and count of overall ratings and the summed sub-rating
    scores over reviews whose status is exactly 'approved'."""
    approved = reviews.filter(F.col("status") == "approved")
    sub_score = sum((F.coalesce(F.col(c), F.col("overall_rating")) for c in SUB_RATINGS),
                    F.lit(0))
    return approved.groupBy("company_id").agg(
        F.sum(F.col("overall_rating").cast("bigint")).alias("_rating_sum"),
        F.count(F.lit(1)).alias("_reviews"),
        F.sum(sub_score.cast("bigint")).alias("_sub_sum"))


def rating_columns() -> list[Column]:
    """average_rating (exact half-up to hundredths), total_reviews, review_quality
    from the columns of :func:`rating_totals` (missing totals give 0)."""
    n = F.col("_reviews")
    hundredths = F.expr("(200 * _rating_sum + _reviews) div (2 * _reviews)")
    average = F.when(n > 0, (hundredths.cast("decimal(12,0)") / 100).try_cast("decimal(3,2)"))
    return [
        F.coalesce(average, F.lit(0).cast("decimal(3,2)")).alias("average_rating"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("total_reviews"),
        F.coalesce(F.col("_sub_sum").cast("double") / (n.cast("double") * 5.0),
                   F.lit(0.0)).alias("review_quality"),
    ]


def active_job_counts(jobs: DataFrame) -> DataFrame:
    return (jobs.filter(F.col("status") == "active")
            .groupBy(F.col("company_id").alias("_cid"))
            .agg(F.count(F.lit(1)).alias("_active_jobs")))


def rated_companies(t) -> DataFrame:
    """Every company row with live ratings and its active-job count."""
    companies = t.table("companies")
    totals = rating_totals(t.table("company_reviews"))
    active = active_job_counts(t.table("jobs"))
    joined = (companies
              .join(totals, companies["id"] == totals["company_id"], "left")
              .drop(totals["company_id"])
              .join(active, companies["id"] == active["_cid"], "left"))
    return joined.withColumn(
        "active_jobs", F.coalesce(F.col("_active_jobs"), F.lit(0)).cast("bigint"))


def with_industry_name(df: DataFrame, industries: DataFrame,
                       key: str = "industry_id") -> DataFrame:
    names = industries.select(F.col("id").alias("_iid"), F.col("name").alias("industry_name"))
    return df.join(names, df[key] == names["_iid"], "left").drop("_iid")


def company_rating_summary(spark: SparkSession, source) -> DataFrame:
    """Per company: mean approved overall rating (half up, two places), review
    count and unrounded review quality; 0, 0, 0 without approved reviews."""
    t = catalog(spark, source)
    companies = t.table("companies").select(F.col("id").alias("company_id"))
    totals = rating_totals(t.table("company_reviews"))
    return companies.join(totals, "company_id", "left").select("company_id", *rating_columns())


COMPANY_RATING_SUMMARY_SQL = """
WITH t AS (
  SELECT company_id, SUM(overall_rating)::BIGINT s, COUNT(*) n,
         SUM(COALESCE(work_culture, overall_rating) + COALESCE(salary_benefits, overall_rating)
           + COALESCE(career_growth, overall_rating) + COALESCE(management, overall_rating)
           + COALESCE(work_life_balance, overall_rating))::BIGINT q
  FROM company_reviews WHERE status = 'approved' GROUP BY company_id)
SELECT c.id AS company_id,
       COALESCE(CAST(CAST((200 * t.s + t.n) // (2 * t.n) AS DECIMAL(12,0)) / 100 AS DECIMAL(3,2)),
                0)::DECIMAL(3,2) AS average_rating,
       COALESCE(t.n, 0)::BIGINT AS total_reviews,
       COALESCE(t.q::DOUBLE / (t.n * 5.0), 0.0) AS review_quality
FROM companies c LEFT JOIN t ON t.company_id = c.id
"""


def top_rated_companies(spark: SparkSession, source, k: int = 8) -> DataFrame:
    """The k best-rated companies: rating, review count, active jobs (all desc),
    then name and id ascending; no minimum review count."""
    t = catalog(spark, source)
    ranked = rated_companies(t).select("id", "name", *rating_columns()[:2], "active_jobs")
    order = [F.col("average_rating").desc(), F.col("total_reviews").desc(),
             F.col("active_jobs").desc(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    return ordering.top_rows(ranked, order, k).select(
        "position", "id", "name", "average_rating", "total_reviews", "active_jobs")


TOP_RATED_COMPANIES_SQL = """
WITH r AS (""" + COMPANY_RATING_SUMMARY_SQL + """),
a AS (SELECT company_id, COUNT(*) n FROM jobs WHERE status = 'active' GROUP BY company_id),
x AS (
  SELECT c.id, c.name, r.average_rating, r.total_reviews, COALESCE(a.n, 0)::BIGINT active_jobs
  FROM companies c JOIN r ON r.company_id = c.id LEFT JOIN a ON a.company_id = c.id)
SELECT (ROW_NUMBER() OVER (ORDER BY average_rating DESC, total_reviews DESC, active_jobs DESC,
        name ASC NULLS LAST, id ASC))::INT AS position, id, name, average_rating, total_reviews,
       active_jobs
FROM x ORDER BY position LIMIT 8
"""


def directory_matches(t, search=None, industry_id=None) -> DataFrame:
    """Companies (active or not) matching the directory filters."""
    companies = t.table("companies")
    if not is_off(search):
        companies = companies.filter(contains_ci(F.col("name"), str(search)))
    if not is_off(industry_id):
        companies = companies.filter(F.col("industry_id") == F.lit(int(industry_id)))
    return companies


def company_directory(spark: SparkSession, source, search=None, industry_id=None,
                      page: int = 1, limit: int = 20) -> DataFrame:
    """One page of companies by name substring and industry, ranked by rating,
    review count and active jobs."""
    t = catalog(spark, source)
    matches = directory_matches(t, search, industry_id)
    rated = rated_companies(t.with_tables(companies=matches))
    rated = with_industry_name(rated, t.table("industries")).select(
        "id", "name", "industry_name", "active_jobs", *rating_columns()[:2])
    order = [F.col("average_rating").desc(), F.col("total_reviews").desc(),
             F.col("active_jobs").desc(), F.col("id").asc()]
    return ordering.page_rows(rated, order, page, limit).select(
        "position", "id", "name", "industry_name", "active_jobs", "average_rating",
        "total_reviews")


COMPANY_DIRECTORY_SQL = """
WITH r AS (""" + COMPANY_RATING_SUMMARY_SQL + """),
a AS (SELECT company_id, COUNT(*) n FROM jobs WHERE status = 'active' GROUP BY company_id),
x AS (
  SELECT c.id, c.name, i.name AS industry_name, COALESCE(a.n, 0)::BIGINT active_jobs,
         r.average_rating, r.total_reviews
  FROM companies c JOIN r ON r.company_id = c.id LEFT JOIN a ON a.company_id = c.id
  LEFT JOIN industries i ON i.id = c.industry_id)
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY average_rating DESC, total_reviews DESC, active_jobs DESC,
          id ASC))::INT AS position, id, name, industry_name, active_jobs, average_rating,
         total_reviews FROM x) WHERE position <= 20
"""


def company_records(t) -> DataFrame:
    """Every company column, with industry name, active-job count and live
    ratings replacing the stored rating columns."""
    rated = rated_companies(t)
    stored = [c for c in t.table("companies").columns
              if c not in ("average_rating", "total_reviews")]
    rated = with_industry_name(rated, t.table("industries"))
    return rated.select(*stored, "industry_name", "active_jobs", *rating_columns()[:2])


def company_details(spark: SparkSession, source) -> DataFrame:
    """Company detail records: identity, place, industry name, active-job count
    and live ratings (the full record is :func:`company_records`)."""
    return company_records(catalog(spark, source)).select(
        "id", "name", "city", "country", "is_active", "industry_name", "active_jobs",
        "average_rating", "total_reviews")


COMPANY_DETAILS_SQL = """
WITH r AS (""" + COMPANY_RATING_SUMMARY_SQL + """),
a AS (SELECT company_id, COUNT(*) n FROM jobs WHERE status = 'active' GROUP BY company_id)
SELECT c.id, c.name, c.city, c.country, c.is_active, i.name AS industry_name,
       COALESCE(a.n, 0)::BIGINT active_jobs, r.average_rating, r.total_reviews
FROM companies c JOIN r ON r.company_id = c.id LEFT JOIN a ON a.company_id = c.id
LEFT JOIN industries i ON i.id = c.industry_id
"""


def reviewer_names(reviews: DataFrame, profiles: DataFrame, anonymous_label: str) -> DataFrame:
    """Reviews with ``reviewer``: trimmed "first last" of the reviewer's profile,
    or the label when blank or without a profile."""
    names = latest_profile(profiles, ["first_name", "last_name"]).select(
        F.col("user_id").alias("_uid"), "first_name", "last_name")
    joined = reviews.join(names, reviews["user_id"] == names["_uid"], "left")
    full = F.trim(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    return joined.withColumn(
        "reviewer", F.coalesce(F.nullif(full, F.lit("")), F.lit(anonymous_label))
    ).drop("_uid", "first_name", "last_name")


def latest_profile(profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One profile per user_id (the latest updated_at, then the largest id),
    carrying only ``columns`` so the scan reads just those."""
    wanted = [c for c in (columns or profiles.columns) if c != "user_id"]
    best = profiles.groupBy("user_id").agg(
        F.max_by(F.struct(*wanted), F.struct(F.col("updated_at"), F.col("id"))).alias("_p"))
    return best.select("user_id", *[F.col("_p." + c).alias(c) for c in wanted])


def public_reviews(spark: SparkSession, source, anonymous_label: str = "Anonymous") -> DataFrame:
    """Approved reviews per company, newest first, with a reviewer display name."""
    t = catalog(spark, source)
    approved = t.table("company_reviews").filter(F.col("status") == "approved")
    named = reviewer_names(approved, t.table("user_profiles"), anonymous_label).select(
        "company_id", "id", "overall_rating", "review_text", "reviewer", "created_at")
    numbered = ordering.number_rows(
        named, [F.col("created_at").desc_nulls_first(), F.col("id").asc()], ["company_id"])
    return numbered.select("company_id", "position", F.col("id").alias("review_id"),
                           "overall_rating", "review_text", "reviewer", "created_at")


PUBLIC_REVIEWS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1)
SELECT r.company_id,
       (ROW_NUMBER() OVER (PARTITION BY r.company_id ORDER BY r.created_at DESC NULLS FIRST,
        r.id))::INT AS position,
       r.id AS review_id, r.overall_rating, r.review_text,
       COALESCE(NULLIF(TRIM(CONCAT_WS(' ', p.first_name, p.last_name)), ''), 'Anonymous')
         AS reviewer,
       r.created_at
FROM company_reviews r LEFT JOIN p ON p.user_id = r.user_id
WHERE r.status = 'approved'
"""


def owner_company_table(companies: DataFrame) -> DataFrame:
    """owner_id -> the owner's company (smallest id) and how many they own."""
    return companies.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.min("id").alias("company_id"), F.count(F.lit(1)).alias("companies_owned"))


def owner_companies(spark: SparkSession, source) -> DataFrame:
    """The one company each owner acts through (smallest id), with industry name."""
    t = catalog(spark, source)
    companies = t.table("companies")
    owners = owner_company_table(companies)
    details = companies.select(F.col("id").alias("_cid"), "name", "industry_id")
    joined = owners.join(details, owners["company_id"] == details["_cid"], "left")
    joined = with_industry_name(joined, t.table("industries"))
    return joined.select("owner_id", "company_id", "name", "industry_name", "companies_owned")


OWNER_COMPANIES_SQL = """
WITH o AS (SELECT owner_id, MIN(id) company_id, COUNT(*) companies_owned FROM companies
           WHERE owner_id IS NOT NULL GROUP BY owner_id)
SELECT o.owner_id, o.company_id, c.name, i.name AS industry_name, o.companies_owned
FROM o JOIN companies c ON c.id = o.company_id LEFT JOIN industries i ON i.id = c.industry_id
"""


def company_pages(spark: SparkSession, source, n: int = 5,
                  anonymous_label: str = "Anonymous") -> DataFrame:
    """Everything a public company page shows, for every company: details, live
    ratings, the latest n approved reviews and the ids of its active jobs."""
    t = catalog(spark, source)
    details = company_records(t).select(
        "id", "name", "industry_name", "active_jobs", "average_rating", "total_reviews")
    approved = t.table("company_reviews").filter(F.col("status") == "approved")
    named = reviewer_names(approved, t.table("user_profiles"), anonymous_label)
    latest = ordering.first_rows_per_group(
        named, ["company_id"], [F.col("created_at").desc_nulls_first(), F.col("id").asc()], n)
    review_lists = latest.groupBy(F.col("company_id").alias("_rc")).agg(
        F.array_sort(F.collect_list(F.struct(
            "position", F.col("id").alias("review_id"), "reviewer", "overall_rating"
        ))).alias("_reviews"))
    open_jobs = (t.table("jobs").filter(F.col("status") == "active")
                 .groupBy(F.col("company_id").alias("_jc"))
                 .agg(F.array_sort(F.collect_list("id")).alias("_open")))
    page = (details.join(review_lists, details["id"] == review_lists["_rc"], "left")
            .join(open_jobs, details["id"] == open_jobs["_jc"], "left"))
    reviews = F.transform(
        F.coalesce(F.col("_reviews"), F.array().cast(review_lists.schema["_reviews"].dataType)),
        lambda r: F.struct(r["review_id"].alias("review_id"), r["reviewer"].alias("reviewer"),
                           r["overall_rating"].alias("overall_rating")))
    return page.select(
        "id", "name", "industry_name", "active_jobs", "average_rating", "total_reviews",
        reviews.alias("latest_reviews"),
        F.coalesce(F.col("_open"), F.array().cast("array<string>")).alias("open_jobs"))


def hiring_funnel(spark: SparkSession, source) -> DataFrame:
    """Per company: jobs, active jobs, views and how many applications reached
    each stage.  Applications are counted per job first (hot job reduced on the
    map side), then rolled up to companies."""
    t = catalog(spark, source)
    jobs = t.table("jobs")
    apps = t.table("job_applications")
    stage = F.col("status")
    per_job = apps.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(stage == "shortlisted").alias("shortlisted"),
        F.count_if(stage == "interview_scheduled").alias("interviews"),
        F.count_if(stage == "hired").alias("hired"),
        F.count_if(stage == "rejected").alias("rejected"),
        F.count_if(stage == "withdrawn").alias("withdrawn"))
    stages = ["applications", "shortlisted", "interviews", "hired", "rejected", "withdrawn"]
    job_rows = jobs.join(per_job, jobs["id"] == per_job["job_id"], "left")
    per_company = job_rows.groupBy(F.col("company_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("status") == "active").alias("active_jobs"),
        F.sum(F.coalesce(F.col("views"), F.lit(0)).cast("bigint")).alias("views"),
        *[F.sum(F.coalesce(F.col(s), F.lit(0))).alias(s) for s in stages])
    companies = t.table("companies").select(F.col("id").alias("company_id"))
    out = companies.join(per_company, companies["company_id"] == per_company["_cid"], "left")
    return out.select("company_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ["jobs", "active_jobs", "views", *stages]])


HIRING_FUNNEL_SQL = """
WITH a AS (
  SELECT job_id, COUNT(*) applications,
         COUNT(*) FILTER (WHERE status = 'shortlisted') shortlisted,
         COUNT(*) FILTER (WHERE status = 'interview_scheduled') interviews,
         COUNT(*) FILTER (WHERE status = 'hired') hired,
         COUNT(*) FILTER (WHERE status = 'rejected') rejected,
         COUNT(*) FILTER (WHERE status = 'withdrawn') withdrawn
  FROM job_applications GROUP BY job_id),
j AS (
  SELECT j.company_id, COUNT(*) jobs, COUNT(*) FILTER (WHERE j.status = 'active') active_jobs,
         SUM(COALESCE(j.views, 0)) views, SUM(COALESCE(a.applications, 0)) applications,
         SUM(COALESCE(a.shortlisted, 0)) shortlisted, SUM(COALESCE(a.interviews, 0)) interviews,
         SUM(COALESCE(a.hired, 0)) hired, SUM(COALESCE(a.rejected, 0)) rejected,
         SUM(COALESCE(a.withdrawn, 0)) withdrawn
  FROM jobs j LEFT JOIN a ON a.job_id = j.id GROUP BY j.company_id)
SELECT c.id AS company_id, COALESCE(jobs, 0)::BIGINT jobs, COALESCE(active_jobs, 0)::BIGINT
       active_jobs, COALESCE(views, 0)::BIGINT views, COALESCE(applications, 0)::BIGINT
       applications, COALESCE(shortlisted, 0)::BIGINT shortlisted,
       COALESCE(interviews, 0)::BIGINT interviews, COALESCE(hired, 0)::BIGINT hired,
       COALESCE(rejected, 0)::BIGINT rejected, COALESCE(withdrawn, 0)::BIGINT withdrawn
FROM companies c LEFT JOIN j ON j.company_id = c.id
"""


def moderation_queue(spark: SparkSession, source, status: str = "pending") -> DataFrame:
    """Reviews in one moderation status ('all' for every status), newest first,
    with company name and reviewer email."""
    t = catalog(spark, source)
    reviews = t.table("company_reviews")
    if status != "all":
        reviews = reviews.filter(F.col("status") == F.lit(status))
    companies = t.table("companies").select(F.col("id").alias("_cid"),
                                            F.col("name").alias("company_name"))
    users = t.table("users").select(F.col("id").alias("_uid"), "email")
    rows = (reviews.join(companies, reviews["company_id"] == companies["_cid"], "inner")
            .join(users, reviews["user_id"] == users["_uid"], "inner")
            .select("id", "company_name", "email", "overall_rating", "status", "created_at"))
    numbered = ordering.number_rows(rows, [F.col("created_at").desc_nulls_first(),
                                           F.col("id").asc()])
    return numbered.select("position", F.col("id").alias("review_id"), "company_name", "email",
                           "overall_rating", "status", "created_at")


MODERATION_QUEUE_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY r.created_at DESC NULLS FIRST, r.id))::INT AS position,
       r.id AS review_id, c.name AS company_name, u.email, r.overall_rating, r.status,
       r.created_at
FROM company_reviews r JOIN companies c ON c.id = r.company_id JOIN users u ON u.id = r.user_id
WHERE r.status = 'pending'
"""


COMPANY_PAGES_SQL = """
WITH r AS (""" + COMPANY_RATING_SUMMARY_SQL + """),
a AS (SELECT company_id, COUNT(*) n FROM jobs WHERE status = 'active' GROUP BY company_id),
p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
        ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1),
pr AS (SELECT v.company_id, v.id AS review_id, v.overall_rating,
         COALESCE(NULLIF(TRIM(CONCAT_WS(' ', p.first_name, p.last_name)), ''), 'Anonymous')
           AS reviewer,
         ROW_NUMBER() OVER (PARTITION BY v.company_id ORDER BY v.created_at DESC NULLS FIRST, v.id)
           AS pos
       FROM company_reviews v LEFT JOIN p ON p.user_id = v.user_id WHERE v.status = 'approved'),
lr AS (SELECT company_id, list({'review_id': review_id, 'reviewer': reviewer,
         'overall_rating': overall_rating} ORDER BY pos) v FROM pr WHERE pos <= 5 GROUP BY 1),
oj AS (SELECT company_id, list(id ORDER BY id) v FROM jobs WHERE status = 'active' GROUP BY 1)
SELECT c.id, c.name, i.name AS industry_name, COALESCE(a.n, 0)::BIGINT AS active_jobs,
       r.average_rating, r.total_reviews, COALESCE(lr.v, []) AS latest_reviews,
       COALESCE(oj.v, []) AS open_jobs
FROM companies c JOIN r ON r.company_id = c.id LEFT JOIN a ON a.company_id = c.id
LEFT JOIN industries i ON i.id = c.industry_id LEFT JOIN lr ON lr.company_id = c.id
LEFT JOIN oj ON oj.company_id = c.id
"""
