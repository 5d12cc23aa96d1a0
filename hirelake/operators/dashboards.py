"""Employer and candidate dashboards, one row per user.

Each child table is aggregated to (key, status) counts first and folded into a
``map<string,bigint>``; the per-key results are then joined 1:1.  Joining raw
children first would multiply rows and inflate sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.maps import count_map, empty_count_map
from hirelake.operators.changes import replay_saved_jobs
from hirelake.operators.companies import latest_profile, owner_company_table
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed

EMPLOYER_SIDE_ROLES = ["employer", "recruiter", "admin", "super_admin"]


def employer_dashboards(spark: SparkSession, source) -> DataFrame:
    """Per employer-side user: their company's jobs and applications by status
    and total views, or ``setup_required`` when they own no company."""
    t = catalog(spark, source)
    users = t.table("users").filter(F.col("role").isin(*EMPLOYER_SIDE_ROLES)).select(
        F.col("id").alias("user_id"))
    owners = owner_company_table(t.table("companies")).select(
        F.col("owner_id").alias("_owner"), "company_id")
    jobs = t.table("jobs")
    job_maps = count_map(jobs, "company_id", "status", "jobs_by_status").withColumnRenamed(
        "company_id", "_jc")
    views = jobs.groupBy(F.col("company_id").alias("_vc")).agg(
        F.sum(F.coalesce(F.col("views"), F.lit(0)).cast("bigint")).alias("_views"))
    # Applications: count per (job, status) first so a hot job is reduced map-side.
    per_job = t.table("job_applications").groupBy("job_id", "status").agg(
        F.count(F.lit(1)).alias("_n"))
    per_company = (per_job.join(jobs.select(F.col("id").alias("job_id"), "company_id"),
                                "job_id", "inner")
                   .groupBy("company_id", F.coalesce(F.col("status"), F.lit("null")).alias("_s"))
                   .agg(F.sum("_n").alias("_n")))
    app_maps = per_company.groupBy(F.col("company_id").alias("_ac")).agg(
        F.map_from_entries(F.collect_list(F.struct("_s", "_n"))).alias("applications_by_status"))
    rows = (users.join(owners, users["user_id"] == owners["_owner"], "left")
            .join(job_maps, F.col("company_id") == F.col("_jc"), "left")
            .join(views, F.col("company_id") == F.col("_vc"), "left")
            .join(app_maps, F.col("company_id") == F.col("_ac"), "left"))
    has = F.col("company_id").isNotNull()
    return rows.select(
        "user_id", "company_id", (~has).alias("setup_required"),
        F.when(has, F.coalesce(F.col("jobs_by_status"), empty_count_map())).alias("jobs_by_status"),
        F.when(has, F.coalesce(F.col("applications_by_status"), empty_count_map()))
        .alias("applications_by_status"),
        F.when(has, F.coalesce(F.col("_views"), F.lit(0)).cast("bigint")).alias("total_views"))


def candidate_dashboards(spark: SparkSession, source) -> DataFrame:
    """Per candidate: stored profile completion (0 when absent), looking flag
    (false when absent), applications by status and saved-job count."""
    t = catalog(spark, source)
    users = t.table("users").filter(F.col("role") == "candidate").select(
        F.col("id").alias("user_id"))
    prof = latest_profile(t.table("user_profiles"), ["profile_completion", "is_actively_looking"]).select(
        F.col("user_id").alias("_pu"), "profile_completion", "is_actively_looking")
    apps = count_map(t.table("job_applications"), "candidate_id", "status",
                     "applications_by_status")
    saved, _ = replay_saved_jobs(feed(t, "job_save", "job_unsave"))
    saved_counts = saved.groupBy(F.col("user_id").alias("_su")).agg(
        F.count(F.lit(1)).alias("_saved"))
    rows = (users.join(prof, users["user_id"] == prof["_pu"], "left")
            .join(apps, users["user_id"] == apps["candidate_id"], "left")
            .join(saved_counts, users["user_id"] == saved_counts["_su"], "left"))
    return rows.select(
        "user_id",
        F.coalesce(F.col("profile_completion"), F.lit(0)).cast("int").alias("profile_completion"),
        F.coalesce(F.col("is_actively_looking"), F.lit(False)).alias("is_actively_looking"),
        F.coalesce(F.col("applications_by_status"), empty_count_map())
        .alias("applications_by_status"),
        F.coalesce(F.col("_saved"), F.lit(0)).cast("bigint").alias("saved_jobs"))


EMPLOYER_DASHBOARDS_SQL = """
WITH o AS (SELECT owner_id, MIN(id) company_id FROM companies WHERE owner_id IS NOT NULL
           GROUP BY owner_id),
js AS (SELECT company_id, map_from_entries(list({'k': s, 'v': n})) m FROM (
         SELECT company_id, COALESCE(status, 'null') s, COUNT(*) n FROM jobs GROUP BY 1, 2)
       GROUP BY 1),
jv AS (SELECT company_id, SUM(COALESCE(views, 0))::BIGINT v FROM jobs GROUP BY 1),
aps AS (SELECT company_id, map_from_entries(list({'k': s, 'v': n})) m FROM (
          SELECT j.company_id, COALESCE(a.status, 'null') s, COUNT(*) n
          FROM job_applications a JOIN jobs j ON j.id = a.job_id GROUP BY 1, 2)
        GROUP BY 1)
SELECT u.id AS user_id, o.company_id, o.company_id IS NULL AS setup_required,
       CASE WHEN o.company_id IS NOT NULL THEN COALESCE(js.m, MAP([]::VARCHAR[], []::BIGINT[]))
       END AS jobs_by_status,
       CASE WHEN o.company_id IS NOT NULL THEN COALESCE(aps.m, MAP([]::VARCHAR[], []::BIGINT[]))
       END AS applications_by_status,
       CASE WHEN o.company_id IS NOT NULL THEN COALESCE(jv.v, 0) END AS total_views
FROM users u LEFT JOIN o ON o.owner_id = u.id LEFT JOIN js ON js.company_id = o.company_id
LEFT JOIN jv ON jv.company_id = o.company_id LEFT JOIN aps ON aps.company_id = o.company_id
WHERE u.role IN ('employer', 'recruiter', 'admin', 'super_admin')
"""

CANDIDATE_DASHBOARDS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1),
a AS (SELECT candidate_id, map_from_entries(list({'k': s, 'v': n})) m FROM (
        SELECT candidate_id, COALESCE(status, 'null') s, COUNT(*) n FROM job_applications
        GROUP BY 1, 2) GROUP BY 1),
e AS (SELECT DISTINCT ON (seq) * FROM api_events WHERE kind IN ('job_save', 'job_unsave')
      AND actor_id IS NOT NULL AND target_id IS NOT NULL),
lu AS (SELECT actor_id, target_id, MAX(seq) FILTER (WHERE kind = 'job_unsave') lu
       FROM e GROUP BY 1, 2),
sv AS (SELECT e.actor_id, COUNT(DISTINCT e.target_id) n FROM e JOIN lu USING (actor_id, target_id)
       WHERE e.kind = 'job_save' AND (lu.lu IS NULL OR e.seq > lu.lu) GROUP BY 1)
SELECT u.id AS user_id, COALESCE(p.profile_completion, 0) AS profile_completion,
       COALESCE(p.is_actively_looking, false) AS is_actively_looking,
       COALESCE(a.m, MAP([]::VARCHAR[], []::BIGINT[])) AS applications_by_status,
       COALESCE(sv.n, 0)::BIGINT AS saved_jobs
FROM users u LEFT JOIN p ON p.user_id = u.id LEFT JOIN a ON a.candidate_id = u.id
LEFT JOIN sv ON sv.actor_id = u.id
WHERE u.role = 'candidate'
"""
