"""Candidate profiles, sections, resumes, application lists and account views.

Per-user sections are numbered with :func:`ordering.number_rows`; resumes
assemble each section with one aggregation per user (a sorted
``collect_list`` of structs) and join the one-row-per-user results, so the
child tables are never multiplied against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import ordering
from hirelake.operators.companies import latest_profile, with_industry_name
from hirelake.sources.catalog import catalog

# Resume template names offered to every user, in display order.
RESUME_TEMPLATES = ["modern", "professional", "executive", "minimal", "creative"]


def candidate_profiles(spark: SparkSession, source) -> DataFrame:
    """Every user with profile fields and job preferences (NULL without a profile);
    the latest profile wins when a user has several.  No password hash."""
    t = catalog(spark, source)
    users = t.table("users").select(F.col("id").alias("user_id"), "email", "role")
    fields = ["first_name", "last_name", "headline", "location", "expected_salary",
              "is_actively_looking", "preferred_job_type", "resume_template"]
    prof = latest_profile(t.table("user_profiles"), fields).select(
        F.col("user_id").alias("_uid"), *fields)
    return users.join(prof, users["user_id"] == prof["_uid"], "left").drop("_uid")


CANDIDATE_PROFILES_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1)
SELECT u.id AS user_id, u.email, u.role, p.first_name, p.last_name, p.headline, p.location,
       p.expected_salary, p.is_actively_looking, p.preferred_job_type, p.resume_template
FROM users u LEFT JOIN p ON p.user_id = u.id
"""


def _skill_rows(t) -> DataFrame:
    skills = t.table("skills").select(F.col("id").alias("_sid"), "name", "category")
    owned = t.table("candidate_skills")
    return owned.join(skills, owned["skill_id"] == skills["_sid"], "inner").drop("_sid")


def candidate_skill_list(spark: SparkSession, source) -> DataFrame:
    """Each user's known skills with proficiency and years, by category (NULL
    last), name and skill id."""
    t = catalog(spark, source)
    rows = _skill_rows(t).select("user_id", "skill_id", "name", "category", "proficiency_level",
                                 "years_of_experience", "id")
    numbered = ordering.number_rows(
        rows, [F.col("category").asc_nulls_last(), F.col("name").asc_nulls_last(),
               F.col("skill_id").asc(), F.col("id").asc()], ["user_id"])
    return numbered.select("user_id", "position", "skill_id", "name", "category",
                           "proficiency_level", "years_of_experience")


CANDIDATE_SKILL_LIST_SQL = """
SELECT cs.user_id, (ROW_NUMBER() OVER (PARTITION BY cs.user_id ORDER BY s.category NULLS LAST,
        s.name, cs.skill_id, cs.id))::INT AS position, cs.skill_id, s.name, s.category,
       cs.proficiency_level, cs.years_of_experience
FROM candidate_skills cs JOIN skills s ON s.id = cs.skill_id
"""


def experience_section(spark: SparkSession, source) -> DataFrame:
    """Each user's work experience, latest start first (NULL first), then id."""
    t = catalog(spark, source)
    rows = t.table("candidate_experience").filter(F.col("user_id").isNotNull()).select(
        "user_id", "id", "company_name", "job_title", "start_date", "end_date", "is_current")
    numbered = ordering.number_rows(
        rows, [F.col("start_date").desc_nulls_first(), F.col("id").asc()], ["user_id"])
    return numbered.select("user_id", "position", "id", "company_name", "job_title",
                           "start_date", "end_date", "is_current")


EXPERIENCE_SECTION_SQL = """
SELECT user_id, (ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY start_date DESC NULLS FIRST,
        id))::INT AS position, id, company_name, job_title, start_date, end_date, is_current
FROM candidate_experience WHERE user_id IS NOT NULL
"""

SKILL_ENTRY = "struct<name:string,proficiency_level:string,years_of_experience:decimal(4,1)>"
EXPERIENCE_ENTRY = ("struct<company_name:string,job_title:string,start_date:date,"
                    "end_date:date,is_current:boolean>")


def build_resumes(spark: SparkSession, source) -> DataFrame:
    """One resume document per user: email, profile fields, skills (by name, then
    skill id) and experience (latest start first, NULL first, then id)."""
    t = catalog(spark, source)
    skills = _skill_rows(t).groupBy(F.col("user_id").alias("_su")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("name").alias("k1"), F.col("skill_id").alias("k2"), F.col("id").alias("k3"),
            F.struct("name", "proficiency_level", "years_of_experience").alias("v")
        ))).alias("_skills"))
    exp = t.table("candidate_experience").filter(F.col("user_id").isNotNull())
    experience = exp.groupBy(F.col("user_id").alias("_eu")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("start_date").isNotNull().alias("k1"),
            (-F.datediff(F.col("start_date"), F.lit("1970-01-01").cast("date"))).alias("k2"),
            F.col("id").alias("k3"),
            F.struct("company_name", "job_title", "start_date", "end_date", "is_current"
                     ).alias("v")
        ))).alias("_exp"))
    users = t.table("users").select(F.col("id").alias("user_id"), "email")
    fields = ["first_name", "last_name", "headline", "summary", "resume_template"]
    prof = latest_profile(t.table("user_profiles"), fields).select(
        F.col("user_id").alias("_pu"), *fields)
    doc = (users.join(prof, users["user_id"] == prof["_pu"], "left")
           .join(skills, users["user_id"] == skills["_su"], "left")
           .join(experience, users["user_id"] == experience["_eu"], "left"))
    return doc.select(
        "user_id", "email", "first_name", "last_name", "headline", "summary", "resume_template",
        F.coalesce(F.transform("_skills", lambda e: e["v"]),
                   F.array().cast(f"array<{SKILL_ENTRY}>")).alias("skills"),
        F.coalesce(F.transform("_exp", lambda e: e["v"]),
                   F.array().cast(f"array<{EXPERIENCE_ENTRY}>")).alias("experience"),
        F.array(*[F.lit(x) for x in RESUME_TEMPLATES]).alias("templates"))


def candidate_sections(spark: SparkSession, source) -> DataFrame:
    """Each user's education, certifications, languages and projects in resume order.

    Education goes by its latest year, certifications by issue date and projects by
    creation, newest first; languages go by name.  Rows without a user are left out."""
    t = catalog(spark, source)
    year = F.coalesce("passing_year", "end_year", "start_year")
    education = t.table("candidate_education").select(
        "user_id", F.lit("education").alias("section"), "id", F.col("institution").alias("name"),
        F.col("degree").alias("detail"), year.cast("bigint").alias("newest"),
        F.lit(None).cast("string").alias("word"))
    section = F.col("section")
    pick = lambda a, b, c: (F.when(section == "certifications", F.col(a))
                            .when(section == "languages", F.col(b)).otherwise(F.col(c)))
    newest = (F.when(section == "certifications", F.unix_date("issue_date").cast("bigint"))
              .when(section == "projects", F.unix_micros("created_at")))
    entries = (t.table("resume_entries").filter(section.isin("certifications", "languages", "projects"))
               .select("user_id", "section", "id", pick("name", "language", "project_name").alias("name"),
                       pick("issuing_organization", "proficiency_level", "technologies_used").alias("detail"),
                       newest.alias("newest"), F.when(section == "languages", F.col("language")).alias("word")))
    rows = education.unionByName(entries).filter(F.col("user_id").isNotNull())
    numbered = ordering.number_rows(
        rows, [F.col("newest").desc_nulls_last(), F.col("word").asc_nulls_last(), F.col("id").asc()],
        ["user_id", "section"])
    return numbered.select("user_id", "section", "position", "id", "name", "detail")


CANDIDATE_SECTIONS_SQL = """
WITH s AS (
  SELECT user_id, 'education' AS section, id, institution AS name, degree AS detail,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY
             COALESCE(passing_year, end_year, start_year) DESC NULLS LAST, id) AS position
  FROM candidate_education
  UNION ALL
  SELECT user_id, section, id, name, issuing_organization,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY issue_date DESC NULLS LAST, id)
  FROM resume_entries WHERE section = 'certifications'
  UNION ALL
  SELECT user_id, section, id, language, proficiency_level,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY language NULLS LAST, id)
  FROM resume_entries WHERE section = 'languages'
  UNION ALL
  SELECT user_id, section, id, project_name, technologies_used,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id)
  FROM resume_entries WHERE section = 'projects')
SELECT user_id, section, position::INT AS position, id, name, detail FROM s WHERE user_id IS NOT NULL
"""


def candidate_applications(spark: SparkSession, source) -> DataFrame:
    """Each candidate's applications (any job status) with job and company, newest first."""
    t = catalog(spark, source)
    apps = t.table("job_applications")
    jobs = t.table("jobs").select(F.col("id").alias("_jid"), F.col("title").alias("job_title"),
                                  F.col("status").alias("job_status"),
                                  F.col("company_id").alias("_jc"))
    companies = t.table("companies").select(F.col("id").alias("_cid"),
                                            F.col("name").alias("company_name"))
    rows = (apps.join(jobs, apps["job_id"] == jobs["_jid"], "inner")
            .join(companies, F.col("_jc") == companies["_cid"], "inner")
            .select("candidate_id", apps["id"], "job_id", "job_title", "job_status", "company_name",
                    apps["status"], "applied_at"))
    numbered = ordering.number_rows(
        rows, [F.col("applied_at").desc_nulls_first(), F.col("id").asc()], ["candidate_id"])
    return numbered.select("candidate_id", "position", F.col("id").alias("application_id"),
                           "job_id", "job_title", "job_status", "company_name", "status",
                           "applied_at")


CANDIDATE_APPLICATIONS_SQL = """
SELECT a.candidate_id, (ROW_NUMBER() OVER (PARTITION BY a.candidate_id ORDER BY a.applied_at DESC,
        a.id))::INT AS position, a.id AS application_id, a.job_id, j.title AS job_title,
       j.status AS job_status, c.name AS company_name, a.status, a.applied_at
FROM job_applications a JOIN jobs j ON j.id = a.job_id JOIN companies c ON c.id = j.company_id
"""


def account_directory(spark: SparkSession, source) -> DataFrame:
    """Account attributes of every user (never the password hash) and whether
    the account may log in (status 'active'; verification not required)."""
    t = catalog(spark, source)
    return t.table("users").select(
        "id", "email", "role", "status", "email_verified",
        F.coalesce(F.col("status") == "active", F.lit(False)).alias("can_login"))


ACCOUNT_DIRECTORY_SQL = """
SELECT id, email, role, status, email_verified, COALESCE(status = 'active', false) AS can_login
FROM users
"""


def employer_jobs(spark: SparkSession, source) -> DataFrame:
    """Each company's jobs in any status, newest first, with industry name and
    application count (0 kept)."""
    t = catalog(spark, source)
    jobs = t.table("jobs")
    counts = t.table("job_applications").groupBy(F.col("job_id").alias("_aj")).agg(
        F.count(F.lit(1)).alias("_apps"))
    rows = jobs.join(counts, jobs["id"] == counts["_aj"], "left")
    rows = with_industry_name(rows, t.table("industries")).select(
        "company_id", "id", "title", "status", "industry_name", "created_at", "_apps")
    numbered = ordering.number_rows(
        rows, [F.col("created_at").desc_nulls_first(), F.col("id").asc()], ["company_id"])
    return numbered.select("company_id", "position", F.col("id").alias("job_id"), "title",
                           "status", "industry_name",
                           F.coalesce(F.col("_apps"), F.lit(0)).cast("bigint")
                           .alias("applications"))


EMPLOYER_JOBS_SQL = """
WITH a AS (SELECT job_id, COUNT(*) n FROM job_applications GROUP BY job_id)
SELECT j.company_id, (ROW_NUMBER() OVER (PARTITION BY j.company_id ORDER BY j.created_at DESC,
        j.id))::INT AS position, j.id AS job_id, j.title, j.status, i.name AS industry_name,
       COALESCE(a.n, 0)::BIGINT AS applications
FROM jobs j LEFT JOIN a ON a.job_id = j.id LEFT JOIN industries i ON i.id = j.industry_id
"""


def applicant_inbox(spark: SparkSession, source, job_id=None, status=None,
                    page: int = 1, limit: int = 20) -> DataFrame:
    """Applications to each company's jobs, newest first, with job title,
    candidate email and profile name; optionally filtered, paged per company."""
    t = catalog(spark, source)
    apps = t.table("job_applications")
    if job_id not in (None, ""):
        apps = apps.filter(F.col("job_id") == F.lit(str(job_id)))
    if status not in (None, ""):
        apps = apps.filter(F.col("status") == F.lit(str(status)))
    jobs = t.table("jobs").select(F.col("id").alias("_jid"), F.col("title").alias("job_title"),
                                  "company_id")
    users = t.table("users").select(F.col("id").alias("_uid"), "email")
    rows = (apps.join(jobs, apps["job_id"] == jobs["_jid"], "inner")
            .join(users, apps["candidate_id"] == users["_uid"], "inner"))
    paged = ordering.page_rows_per_group(
        rows, ["company_id"], [F.col("applied_at").desc_nulls_first(), F.col("id").asc()],
        page, limit)
    names = latest_profile(t.table("user_profiles"), ["first_name", "last_name"]).select(
        F.col("user_id").alias("_pu"), "first_name", "last_name")
    out = paged.join(names, paged["candidate_id"] == names["_pu"], "left")
    return out.select("company_id", "position", F.col("id").alias("application_id"),
                      "job_title", "email", "first_name", "last_name", "status", "applied_at")


APPLICANT_INBOX_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1),
r AS (
  SELECT j.company_id, (ROW_NUMBER() OVER (PARTITION BY j.company_id ORDER BY a.applied_at DESC,
          a.id))::INT AS position, a.id AS application_id, j.title AS job_title, u.email,
         a.candidate_id, a.status, a.applied_at
  FROM job_applications a JOIN jobs j ON j.id = a.job_id JOIN users u ON u.id = a.candidate_id)
SELECT r.company_id, r.position, r.application_id, r.job_title, r.email, p.first_name,
       p.last_name, r.status, r.applied_at
FROM r LEFT JOIN p ON p.user_id = r.candidate_id WHERE r.position <= 20
"""


BUILD_RESUMES_SQL = """
WITH p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY updated_at DESC, id DESC) rn FROM user_profiles) WHERE rn = 1),
s AS (SELECT cs.user_id, list({'name': sk.name, 'proficiency_level': cs.proficiency_level,
             'years_of_experience': cs.years_of_experience} ORDER BY sk.name, cs.skill_id, cs.id) v
      FROM candidate_skills cs JOIN skills sk ON sk.id = cs.skill_id GROUP BY cs.user_id),
e AS (SELECT user_id, list({'company_name': company_name, 'job_title': job_title,
             'start_date': start_date, 'end_date': end_date, 'is_current': is_current}
             ORDER BY start_date DESC NULLS FIRST, id) v
      FROM candidate_experience WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id AS user_id, u.email, p.first_name, p.last_name, p.headline, p.summary,
       p.resume_template, COALESCE(s.v, []) AS skills, COALESCE(e.v, []) AS experience,
       ['modern', 'professional', 'executive', 'minimal', 'creative'] AS templates
FROM users u LEFT JOIN p ON p.user_id = u.id LEFT JOIN s ON s.user_id = u.id
LEFT JOIN e ON e.user_id = u.id
"""
