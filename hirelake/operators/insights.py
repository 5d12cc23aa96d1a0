"""Market and data-stewardship insights over the job-board tables.

* ``review_response_times``: how fast and how often each company answers its
  public reviews (percentiles come from a mergeable sketch, so a company with
  a huge review count never collects its reviews in one task).
* ``skill_supply_demand``: per skill, candidates who hold it against jobs
  posted asking for it.
* ``data_quality_report``: counts of soft anomalies the declared rules do not
  catch (inverted ranges, zero openings, missing flags, padded text,
  non-canonical values, case-variant duplicates).
* ``signup_retention``: how many users of each signup month are active later.
* ``revenue_report``: orders, buyers and revenue by month, gateway and product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.values import utc_date
from hirelake.operators import billing
from hirelake.operators.changes import replay_job_posts
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed


def review_response_times(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Per company, over its approved reviews: how many, how many the employer
    answered, the answer rate, and the median and 90th-percentile hours from
    review to answer (answers stamped before the review are left out)."""
    t = catalog(spark, source)
    reviews = t.table("company_reviews").filter(F.col("status") == "approved")
    answered = F.col("employer_response").isNotNull() & F.col("employer_responded_at").isNotNull()
    hours = ((F.unix_micros("employer_responded_at") - F.unix_micros("created_at"))
             / F.lit(3_600_000_000.0))
    usable = answered & (hours >= 0)
    per = reviews.groupBy(F.col("company_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("_approved"),
        F.count_if(answered).alias("_answered"),
        F.percentile_approx(F.when(usable, hours), [0.5, 0.9], accuracy).alias("_p"))
    companies = t.table("companies").select(F.col("id").alias("company_id"))
    rows = companies.join(per, companies["company_id"] == per["_cid"], "left")
    approved = F.coalesce(F.col("_approved"), F.lit(0))
    answered_n = F.coalesce(F.col("_answered"), F.lit(0))
    return rows.select(
        "company_id", approved.cast("bigint").alias("approved_reviews"),
        answered_n.cast("bigint").alias("answered"),
        F.when(approved > 0, answered_n / approved).alias("answer_rate"),
        F.col("_p")[0].alias("median_hours"), F.col("_p")[1].alias("p90_hours"))


def skill_supply_demand(spark: SparkSession, source) -> DataFrame:
    """Per skill: candidates holding it (and at advanced or expert level)
    against accepted job posts that ask for it."""
    t = catalog(spark, source)
    skills = t.table("skills").select(F.col("id").alias("skill_id"), "name", "category")
    owned = t.table("candidate_skills")
    level = F.lower(F.trim(F.col("proficiency_level")))
    supply = owned.groupBy("skill_id").agg(
        F.countDistinct("user_id").alias("candidates"),
        F.countDistinct(F.when(level.isin("advanced", "expert"), F.col("user_id")))
        .alias("skilled_candidates"))
    _, job_skills, _, _ = replay_job_posts(t.table("jobs"), t.table("companies"),
                                           feed(t, "job_post"))
    demand = job_skills.groupBy("skill_id").agg(F.countDistinct("job_id").alias("posted_jobs"))
    rows = skills.join(supply, "skill_id", "left").join(demand, "skill_id", "left")
    candidates = F.coalesce(F.col("candidates"), F.lit(0))
    jobs = F.coalesce(F.col("posted_jobs"), F.lit(0))
    return rows.select(
        "skill_id", "name", "category", candidates.cast("bigint").alias("candidates"),
        F.coalesce(F.col("skilled_candidates"), F.lit(0)).cast("bigint")
        .alias("skilled_candidates"),
        jobs.cast("bigint").alias("posted_jobs"),
        F.when(jobs > 0, candidates / jobs).alias("candidates_per_job"))


# (table, check, predicate) -- soft anomalies, counted per check.
QUALITY_CHECKS = [
    ("jobs", "salary_range_inverted", "salary_max < salary_min"),
    ("jobs", "experience_range_inverted", "experience_max < experience_min"),
    ("jobs", "zero_openings", "openings = 0"),
    ("jobs", "title_padded", "title <> trim(title)"),
    ("companies", "name_padded", "name <> trim(name)"),
    ("candidate_experience", "ends_before_start", "end_date < start_date"),
    ("candidate_experience", "missing_start", "start_date IS NULL"),
    ("candidate_experience", "owner_only_in_legacy_column",
     "user_id IS NULL AND candidate_id IS NOT NULL"),
    ("users", "email_padded", "email <> trim(email)"),
    ("user_profiles", "first_name_blank_or_padded",
     "trim(first_name) = '' OR first_name <> trim(first_name)"),
    ("user_profiles", "looking_flag_missing", "is_actively_looking IS NULL"),
    ("candidate_skills", "proficiency_not_canonical",
     "proficiency_level IS NULL OR proficiency_level NOT IN "
     "('beginner', 'intermediate', 'advanced', 'expert')"),
    ("jobs", "views_missing", "views IS NULL"),
    ("company_reviews", "status_not_canonical",
     "status IS NULL OR status NOT IN ('approved', 'pending', 'rejected')"),
]

# (table, check, column): rows whose trimmed, lower-cased value is shared by
# another row, i.e. separate records that differ only in case or spaces.
CASE_VARIANT_CHECKS = [
    ("users", "email_case_variant_duplicate", "email"),
    ("skills", "name_case_variant_duplicate", "name"),
]


def data_quality_report(spark: SparkSession, source) -> DataFrame:
    """One row per soft check: rows failing it and the smallest failing id.
    Case-variant duplicates (separate accounts or skills whose trimmed,
    lower-cased email or name collide) are counted as well."""
    t = catalog(spark, source)
    parts = []
    for table, check, predicate in QUALITY_CHECKS:
        failing = F.coalesce(F.expr(predicate), F.lit(False))
        parts.append(t.table(table).agg(
            F.count_if(failing).alias("rows"),
            F.min(F.when(failing, F.col("id").cast("string"))).alias("first_id"))
            .select(F.lit(table).alias("table"), F.lit(check).alias("check"), "rows", "first_id"))
    for table, check, column in CASE_VARIANT_CHECKS:
        rows = t.table(table).withColumn("_norm", F.lower(F.trim(F.col(column))))
        shared = (rows.filter(F.col("_norm").isNotNull()).groupBy("_norm")
                  .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
        dupes = rows.join(shared, "_norm", "left_semi")
        parts.append(dupes.agg(F.count(F.lit(1)).alias("rows"),
                               F.min(F.col("id").cast("string")).alias("first_id"))
                     .select(F.lit(table).alias("table"), F.lit(check).alias("check"), "rows",
                             "first_id"))
    return reduce(DataFrame.unionByName, parts)


def _quality_sql() -> str:
    q = [f"SELECT '{table}' AS \"table\", '{check}' AS \"check\", "
         f"COUNT(*) FILTER (WHERE COALESCE({pred}, false))::BIGINT AS \"rows\", "
         f"MIN(CASE WHEN COALESCE({pred}, false) THEN id::VARCHAR END) AS first_id FROM {table}"
         for table, check, pred in QUALITY_CHECKS]
    q += [f"SELECT '{table}', '{check}', COUNT(*)::BIGINT, MIN(id::VARCHAR) FROM {table} "
          f"WHERE lower(trim({col})) IN (SELECT lower(trim({col})) FROM {table} WHERE {col} IS "
          f"NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)" for table, check, col in CASE_VARIANT_CHECKS]
    return "\nUNION ALL\n".join(q)


DATA_QUALITY_REPORT_SQL = _quality_sql()


def signup_retention(spark: SparkSession, source) -> DataFrame:
    """Per signup month, how many of its users made a request in each later month."""
    t = catalog(spark, source)
    month = lambda stamp: 12 * F.year(utc_date(F.col(stamp))) + F.month(utc_date(F.col(stamp))) - 1
    # Each user's months are brought together before the log is shuffled.
    active = t.table("api_events").filter("actor_id is not null").select(
        "actor_id", month("received_at").alias("active_month")).distinct()
    joined = t.table("users").groupBy("id").agg(F.min("created_at").alias("created_at")).select(
        "id", month("created_at").alias("joined"))
    sizes = joined.groupBy(F.col("joined").alias("_joined")).agg(F.count(F.lit(1)).alias("users"))
    later = (active.join(joined, F.col("actor_id") == F.col("id")).filter("active_month >= joined")
             .groupBy("joined", (F.col("active_month") - F.col("joined")).alias("month")).agg(F.count(F.lit(1)).alias("active")))
    cohort = F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1))
    return later.join(sizes, F.col("joined") == F.col("_joined")).select(
        cohort.alias("cohort"), F.col("month").cast("int").alias("month"), "users", "active")


SIGNUP_RETENTION_SQL = """
WITH u AS (SELECT id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE c FROM users),
a AS (SELECT DISTINCT actor_id, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE m FROM api_events)
SELECT c AS cohort, date_diff('month', c, m)::INTEGER AS month, (SELECT COUNT(*) FROM u x WHERE x.c = u.c) AS users,
       COUNT(*) AS active
FROM u JOIN a ON actor_id = id AND m >= c GROUP BY c, m
"""


def revenue_report(spark: SparkSession, source, secrets: billing.GatewaySecrets = billing.SANDBOX_SECRETS) -> DataFrame:
    """Orders placed and paid, buyers and revenue per month, currency, gateway and product, with a
    subtotal for each gateway and for each currency (where product, then gateway too, is 'all').

    An order also counts as paid if any verified callback says so, whatever its stored status."""
    t = catalog(spark, source)
    orders = t.table("payment_orders")
    verified, _ = billing.verify_rows(feed(t, "payment_callback"), orders, secrets)
    confirmed = verified.filter("is_success").select(F.col("order_id").alias("_confirmed")).distinct()
    month = F.trunc(utc_date(F.col("created_at")), "month")
    paid = F.coalesce(F.col("status") == "success", F.lit(False)) | F.col("_confirmed").isNotNull()
    # One row a buyer and product first, so that counting distinct buyers starts from few rows.
    bought = (orders.join(confirmed, F.col("order_id") == F.col("_confirmed"), "left")
              .select(month.alias("month"), "currency", "gateway", F.coalesce("plan_id", F.lit("credits")).alias("product"),
                      "user_id", "amount", paid.alias("paid"))
              .groupBy("month", "currency", "gateway", "product", "user_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if("paid").alias("paid"), F.sum(F.when(F.col("paid"), F.col("amount"))).alias("revenue")))
    keys = [F.col(c) for c in ("month", "currency", "gateway", "product")]
    totals = bought.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        F.sum("orders").alias("orders"), F.sum("paid").alias("paid"),
        F.count_distinct(F.when(F.col("paid") > 0, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    return totals.select("month", "currency", *[F.coalesce(c, F.lit("all")).alias(c) for c in ("gateway", "product")],
                         "orders", "paid", "buyers", "revenue")


# Reads the callbacks' verdicts from a view named verify_callbacks.
REVENUE_REPORT_SQL = """
WITH o AS (SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, currency, gateway,
                  COALESCE(plan_id, 'credits') AS product, user_id, amount,
                  status = 'success' OR COALESCE(order_id IN (SELECT order_id FROM verify_callbacks WHERE is_success AND order_id IS NOT NULL), false) AS ok
           FROM payment_orders)
SELECT month, currency, COALESCE(gateway, 'all') AS gateway, COALESCE(product, 'all') AS product, COUNT(*) AS orders,
       COUNT(*) FILTER (ok) AS paid, COUNT(DISTINCT user_id) FILTER (ok) AS buyers, COALESCE(SUM(amount) FILTER (ok), 0)::DECIMAL(22, 2) AS revenue
FROM o GROUP BY GROUPING SETS ((month, currency, gateway, product), (month, currency, gateway), (month, currency))
"""
