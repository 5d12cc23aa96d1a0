"""Job-view analytics over the event log.

About a tenth of all events are views of one hot job, so every count here is
a grouped aggregate with map-side partial aggregation (the hot job arrives
at its reducer as one partial count per map task).  Distinct viewers use
HyperLogLog++ (``approx_count_distinct``), whose sketches merge partially
as well; exact distinct counts are only used where a result must be exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import ordering
from hirelake.functions.values import utc_date
from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed

# Relative standard error of the distinct-viewer sketch (dashboards accept up to 2%).
VIEWER_SKETCH_RSD = 0.01


def view_counts(views: DataFrame) -> DataFrame:
    return views.groupBy(F.col("target_id").alias("job_id")).agg(
        F.count(F.lit(1)).alias("_logged"))


def add_logged_views(jobs: DataFrame, views: DataFrame) -> DataFrame:
    """Jobs with ``views`` = stored views (NULL as 0) plus logged views of the
    job while active; views of unknown or non-active jobs are ignored."""
    counts = view_counts(views)
    rows = jobs.join(counts, jobs["id"] == counts["job_id"], "left").drop(counts["job_id"])
    stored = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    added = F.when(F.col("status") == "active", F.coalesce(F.col("_logged"), F.lit(0))).otherwise(0)
    return rows.withColumn("views", stored + added).drop("_logged")


def job_view_counts(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Add logged job views to each job's stored view count and write the new
    jobs snapshot."""
    t = catalog(spark, source)
    snapshot = add_logged_views(t.table("jobs"), feed(t, "job_view"))
    written = write_tables(spark, new_output_dir(spark, "jobs", out), {"jobs": snapshot})
    return written["jobs"].select(F.col("id").alias("job_id"), "status", "views")


JOB_VIEW_COUNTS_SQL = """
WITH v AS (SELECT target_id, COUNT(DISTINCT seq) n FROM api_events WHERE kind = 'job_view'
           GROUP BY target_id)
SELECT j.id AS job_id, j.status,
       (COALESCE(j.views, 0) + CASE WHEN j.status = 'active' THEN COALESCE(v.n, 0) ELSE 0 END
       )::BIGINT AS views
FROM jobs j LEFT JOIN v ON v.target_id = j.id
"""


def daily_job_views(spark: SparkSession, source) -> DataFrame:
    """Views per job per UTC day of the sending clock (arrival time when the
    client sent none), so late arrivals count in the day they belong to."""
    t = catalog(spark, source)
    views = feed(t, "job_view").filter(F.col("target_id").isNotNull())
    day = utc_date(F.coalesce(F.col("sent_at"), F.col("received_at")))
    return views.groupBy(F.col("target_id").alias("job_id"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("actor_id").isNull()).alias("anonymous"),
        F.countDistinct("actor_id").alias("viewers"))


DAILY_JOB_VIEWS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM api_events WHERE kind = 'job_view'
           AND target_id IS NOT NULL)
SELECT target_id AS job_id, CAST(COALESCE(sent_at, received_at) AS DATE) AS day,
       COUNT(*)::BIGINT views, COUNT(*) FILTER (WHERE actor_id IS NULL)::BIGINT anonymous,
       COUNT(DISTINCT actor_id)::BIGINT viewers
FROM e GROUP BY 1, 2
"""


def approx_job_viewers(spark: SparkSession, source, rsd: float = VIEWER_SKETCH_RSD
                       ) -> DataFrame:
    """Approximate distinct signed-in viewers per job (HyperLogLog++).  Repeated
    deliveries repeat an actor id, which a distinct sketch ignores, so the log is
    not deduplicated first."""
    t = catalog(spark, source)
    views = (t.table("api_events").filter(F.col("kind") == "job_view")
             .filter(F.col("actor_id").isNotNull() & F.col("target_id").isNotNull()))
    return views.groupBy(F.col("target_id").alias("job_id")).agg(
        F.approx_count_distinct("actor_id", rsd).cast("bigint").alias("viewers"))


def job_popularity(spark: SparkSession, source, k: int = 20, start=None, until=None
                   ) -> DataFrame:
    """Top k active jobs by distinct logged views with ``start`` <= received_at
    < ``until`` (None is open), for featured-job selection."""
    t = catalog(spark, source)
    views = t.table("api_events").filter(F.col("kind") == "job_view")
    if start is not None:
        views = views.filter(F.col("received_at") >= F.lit(start).cast("timestamp"))
    if until is not None:
        views = views.filter(F.col("received_at") < F.lit(until).cast("timestamp"))
    counts = views.dropDuplicates(["seq"]).groupBy(F.col("target_id").alias("job_id")).agg(
        F.count(F.lit(1)).alias("views"))
    active = t.table("jobs").filter(F.col("status") == "active").select(
        F.col("id").alias("_jid"), "title").dropDuplicates(["_jid"])
    ranked = counts.join(active, counts["job_id"] == active["_jid"], "inner")
    top = ordering.top_rows(ranked, [F.col("views").desc(), F.col("job_id").asc()], k)
    return top.select("position", "job_id", "title", "views")


JOB_POPULARITY_SQL = """
WITH v AS (SELECT target_id, COUNT(DISTINCT seq) n FROM api_events WHERE kind = 'job_view'
           GROUP BY target_id)
SELECT (ROW_NUMBER() OVER (ORDER BY v.n DESC, v.target_id))::INT AS position,
       v.target_id AS job_id, j.title, v.n::BIGINT AS views
FROM v JOIN jobs j ON j.id = v.target_id WHERE j.status = 'active'
ORDER BY position LIMIT 20
"""


def saved_job_list(spark: SparkSession, source) -> DataFrame:
    """Each user's saved jobs (after replaying save/unsave), newest save first,
    with job title, status, salary range and company name."""
    from hirelake.operators.changes import replay_saved_jobs
    t = catalog(spark, source)
    saved, _ = replay_saved_jobs(feed(t, "job_save", "job_unsave"))
    jobs = t.table("jobs").select(F.col("id").alias("_jid"), "title", "status", "salary_min",
                                  "salary_max", F.col("company_id").alias("_jc"))
    companies = t.table("companies").select(F.col("id").alias("_cid"),
                                            F.col("name").alias("company_name"))
    rows = (saved.join(jobs, saved["job_id"] == jobs["_jid"], "inner")
            .join(companies, F.col("_jc") == companies["_cid"], "inner"))
    numbered = ordering.number_rows(
        rows, [F.col("saved_at").desc_nulls_first(), F.col("job_id").asc()], ["user_id"])
    return numbered.select("user_id", "position", "job_id", "title", "status", "salary_min",
                           "salary_max", "company_name", "saved_at")


SAVED_JOB_LIST_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM api_events WHERE kind IN ('job_save', 'job_unsave')
           AND actor_id IS NOT NULL AND target_id IS NOT NULL),
u AS (SELECT actor_id, target_id, MAX(seq) FILTER (WHERE kind = 'job_unsave') lu
      FROM e GROUP BY 1, 2),
s AS (SELECT e.actor_id AS user_id, e.target_id AS job_id, arg_min(e.received_at, e.seq) saved_at
      FROM e JOIN u USING (actor_id, target_id)
      WHERE e.kind = 'job_save' AND (u.lu IS NULL OR e.seq > u.lu) GROUP BY 1, 2)
SELECT s.user_id, (ROW_NUMBER() OVER (PARTITION BY s.user_id ORDER BY s.saved_at DESC,
        s.job_id))::INT AS position, s.job_id, j.title, j.status, j.salary_min, j.salary_max,
       c.name AS company_name, s.saved_at
FROM s JOIN jobs j ON j.id = s.job_id JOIN companies c ON c.id = j.company_id
"""
