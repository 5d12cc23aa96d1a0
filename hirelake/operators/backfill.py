"""Backfills of legacy columns and keyed deletes along foreign keys.

Backfills change only the rows their guard selects and are idempotent;
every column is derived in one projection, so each reads the old values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog

DEFAULT_COUNTRY = "India"


def fill_company_city(companies: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Missing city: location text before the first comma (untrimmed; NULL when
    empty); missing country: the default."""
    head = F.nullif(F.split_part(F.col("location"), F.lit(","), F.lit(1)), F.lit(""))
    return companies.withColumns({
        "city": F.coalesce(F.col("city"), head),
        "country": F.coalesce(F.col("country"), F.lit(default_country))})


def backfill_company_city(spark: SparkSession, source) -> DataFrame:
    """Fill missing company city from the location text and missing country."""
    t = catalog(spark, source)
    return fill_company_city(t.table("companies")).select("id", "location", "city", "country")


BACKFILL_COMPANY_CITY_SQL = """
SELECT id, location, COALESCE(city, NULLIF(split_part(location, ',', 1), '')) AS city,
       COALESCE(country, 'India') AS country
FROM companies
"""


def fill_experience(experience: DataFrame) -> DataFrame:
    """Owner and current flag of legacy rows from the legacy columns."""
    guard = F.col("user_id").isNull() | F.col("is_current").isNull()
    return experience.withColumns({
        "user_id": F.when(guard, F.coalesce(F.col("user_id"), F.col("candidate_id")))
        .otherwise(F.col("user_id")),
        "is_current": F.when(guard, F.coalesce(F.col("is_current"), F.col("is_currently_working")))
        .otherwise(F.col("is_current"))})


def backfill_experience(spark: SparkSession, source) -> DataFrame:
    """Fill the owner and current-job flag of legacy experience rows."""
    t = catalog(spark, source)
    return fill_experience(t.table("candidate_experience")).select("id", "user_id", "is_current")


BACKFILL_EXPERIENCE_SQL = """
SELECT id, COALESCE(user_id, candidate_id) AS user_id,
       COALESCE(is_current, is_currently_working) AS is_current
FROM candidate_experience
"""

# Legacy profile column -> current profile column.
LEGACY_PROFILE_COLUMNS = {
    "bio": "summary",
    "phone_number": "phone",
    "preferred_salary_max": "expected_salary",
    "expected_notice_period": "notice_period_days",
    "profile_completion_percentage": "profile_completion",
}


def import_legacy(profiles: DataFrame, legacy: DataFrame, order_column: str | None = None
                  ) -> DataFrame:
    """Existing profiles plus one imported profile per legacy user without one
    (the first legacy row per user wins), marked actively looking."""
    renamed = legacy.withColumnsRenamed(
        {k: v for k, v in LEGACY_PROFILE_COLUMNS.items() if k in legacy.columns})
    order = F.col(order_column) if order_column else F.monotonically_increasing_id()
    first = renamed.withColumn("_order", order).groupBy("user_id").agg(
        F.min_by(F.struct(*[c for c in renamed.columns if c != "user_id"]), "_order").alias("_r"))
    first = first.select("user_id", "_r.*")
    missing = first.join(profiles.select("user_id").distinct(), "user_id", "left_anti")
    types = dict(profiles.dtypes)
    new = missing.select(*[
        (F.lit(True) if c == "is_actively_looking"
         else F.col(c) if c in missing.columns else F.lit(None)).cast(types[c]).alias(c)
        for c in profiles.columns])
    return profiles.unionByName(new)


# Rows that go with the row they refer to: (child, its columns, parent).  Of several columns the
# first that is not NULL counts, as older rows name their owner elsewhere.
CASCADE_EDGES = [
    ("jobs", ["company_id"], "companies"),
    ("company_reviews", ["company_id"], "companies"),
    ("job_applications", ["job_id"], "jobs"),
    ("user_profiles", ["user_id"], "users"),
    ("company_reviews", ["user_id"], "users"),
    ("candidate_skills", ["user_id"], "users"),
    ("job_applications", ["candidate_id"], "users"),
    ("candidate_experience", ["user_id", "candidate_id"], "users"),
    ("candidate_education", ["user_id", "candidate_id"], "users"),
    ("resume_entries", ["user_id", "candidate_id"], "users"),
]
# References that keep the row they name from being deleted.
BLOCKING_EDGES = [("companies", ["owner_id"], "users"), ("payment_orders", ["user_id"], "users")]


def cascade(t, table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``keys`` (a one-column frame of ids) from ``table`` and, along the cascade edges,
    every dependant row.

    Returns the remaining rows of every table concerned, and the refused keys: (id, table),
    one row for each table whose reference blocks a key."""
    keys = keys.select(F.col(keys.columns[0]).alias("_k")).distinct()
    refused = keys.limit(0).select(F.col("_k").alias("id"), F.lit("").alias("table"))
    for child, columns, parent in BLOCKING_EDGES:
        if parent == table:
            named = t.table(child).select(F.coalesce(*columns).alias("_k"))
            refused = refused.unionByName(keys.join(named, "_k", "left_semi").select(
                F.col("_k").alias("id"), F.lit(child).alias("table")))
    keys = keys.join(refused, F.col("_k") == F.col("id"), "left_anti")
    deleted = {table: keys}
    remaining = {table: t.table(table).join(keys, F.col(key_of(table)) == F.col("_k"),
                                           "left_anti")}
    changed = True
    while changed:
        changed = False
        for child, columns, parent in CASCADE_EDGES:
            if parent in deleted and child not in deleted:
                rows = t.table(child)
                named = F.coalesce(*columns) == F.col("_k")
                deleted[child] = rows.join(deleted[parent], named, "left_semi").select(
                    F.col(key_of(child)).alias("_k"))
                remaining[child] = rows.join(deleted[parent], named, "left_anti")
                changed = True
    return remaining, refused


def key_of(table: str) -> str:
    return "id"


def cascade_delete_companies(spark: SparkSession, source, company_ids: DataFrame,
                             out: str | None = None) -> DataFrame:
    """Remove companies with their jobs, those jobs' applications and the
    companies' reviews; write new snapshots and count the rows left."""
    t = catalog(spark, source)
    remaining, refused = cascade(t, "companies", company_ids)
    tables = ["companies", "jobs", "job_applications", "company_reviews"]
    written = write_tables(spark, new_output_dir(spark, "cascade_delete", out),
                           {**{name: remaining[name] for name in tables}, "refused": refused})
    counts = None
    for name in tables:
        c = written[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def erase_accounts(spark: SparkSession, source, status: str = "inactive", out: str | None = None) -> DataFrame:
    """Erase all users of one status with their personal rows, but for those who own a company or
    have a payment order; write new snapshots and the refused accounts, and count what went."""
    t = catalog(spark, source)
    chosen = t.table("users").filter(F.col("status") == status).select("id")
    remaining, refused = cascade(t, "users", chosen)
    written = write_tables(spark, new_output_dir(spark, "erased_accounts", out), {**remaining, "refused": refused})
    counts = []
    for name in remaining:
        before, after = [df.agg(F.count(F.lit(1))).first()[0] for df in (t.table(name), written[name])]
        counts.append((name, before - after, after))
    # One row for each table.
    return spark.createDataFrame(counts, "table string, removed bigint, remaining bigint")


def _col_or_null(df: DataFrame, name: str, kind: str = "string"):
    """A legacy column when the frame has it, else NULL (absent legacy columns)."""
    return F.col(name) if name in df.columns else F.lit(None).cast(kind)


def backfill_education(df: DataFrame) -> DataFrame:
    """Fill education rows from legacy columns: owner, institution (both
    spellings), qualification, years from dates and grade as text.  Only rows
    missing an owner or an institution change; every value reads the old row."""
    guard = (F.col("user_id").isNull() | F.col("institution").isNull()
             | F.col("university_college").isNull())
    legacy_name = _col_or_null(df, "institution_name")
    legacy_grade = _col_or_null(df, "grade_percentage", "decimal(10,2)").cast("string")
    start = F.year(_col_or_null(df, "start_date", "date"))
    end = F.year(_col_or_null(df, "end_date", "date"))
    filled = {
        "user_id": F.coalesce(F.col("user_id"), _col_or_null(df, "candidate_id")),
        "institution": F.coalesce(F.col("institution"), legacy_name),
        "university_college": F.coalesce(F.col("university_college"), legacy_name),
        "highest_qualification": F.coalesce(F.col("highest_qualification"), F.col("degree")),
        "start_year": F.coalesce(F.col("start_year"), start),
        "end_year": F.coalesce(F.col("end_year"), end),
        "passing_year": F.coalesce(F.col("passing_year"), end),
        "is_current": F.coalesce(F.col("is_current"),
                                 _col_or_null(df, "is_currently_studying", "boolean")),
        "grade": F.coalesce(F.col("grade"), legacy_grade),
        "percentage_cgpa": F.coalesce(F.col("percentage_cgpa"), legacy_grade),
    }
    return df.withColumns({c: F.when(guard, v).otherwise(F.col(c)) for c, v in filled.items()})


def backfill_skills_and_certifications(df: DataFrame, kind: str, as_of) -> DataFrame:
    """Fill legacy skill or certification rows.  Skills: owner from
    candidate_id, created_at from added_at, else ``as_of``.  Certifications:
    owner, name from certification_name, updated_at from created_at, else
    ``as_of``.  Only rows missing one of those targets change."""
    now = F.lit(as_of).cast("timestamp")
    owner = F.coalesce(F.col("user_id"), _col_or_null(df, "candidate_id"))
    if kind == "skills":
        guard = F.col("user_id").isNull() | F.col("created_at").isNull()
        filled = {"user_id": owner,
                  "created_at": F.coalesce(F.col("created_at"),
                                           _col_or_null(df, "added_at", "timestamp"), now)}
    elif kind == "certifications":
        guard = (F.col("user_id").isNull() | F.col("name").isNull()
                 | F.col("updated_at").isNull())
        filled = {"user_id": owner,
                  "name": F.coalesce(F.col("name"), _col_or_null(df, "certification_name")),
                  "updated_at": F.coalesce(F.col("updated_at"), F.col("created_at"), now)}
    else:
        raise ValueError(f"unknown kind {kind!r}: skills or certifications")
    return df.withColumns({c: F.when(guard, v).otherwise(F.col(c)) for c, v in filled.items()})


def write_education_backfill(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Fill legacy education rows and write the next education table."""
    filled = backfill_education(catalog(spark, source).table("candidate_education"))
    written = write_tables(spark, new_output_dir(spark, "education", out), {"candidate_education": filled})
    return written["candidate_education"].select(
        "id", "user_id", "institution", "university_college", "highest_qualification", "start_year", "end_year",
        "passing_year", "is_current", "grade", "percentage_cgpa")


BACKFILL_EDUCATION_SQL = """
SELECT id, CASE WHEN g THEN COALESCE(user_id, candidate_id) ELSE user_id END AS user_id,
  CASE WHEN g THEN COALESCE(institution, institution_name) ELSE institution END AS institution,
  CASE WHEN g THEN COALESCE(university_college, institution_name) ELSE university_college END AS university_college,
  CASE WHEN g THEN COALESCE(highest_qualification, degree) ELSE highest_qualification END AS highest_qualification,
  CASE WHEN g THEN COALESCE(start_year, year(start_date)) ELSE start_year END::INTEGER AS start_year,
  CASE WHEN g THEN COALESCE(end_year, year(end_date)) ELSE end_year END::INTEGER AS end_year,
  CASE WHEN g THEN COALESCE(passing_year, year(end_date)) ELSE passing_year END::INTEGER AS passing_year,
  CASE WHEN g THEN COALESCE(is_current, is_currently_studying) ELSE is_current END AS is_current,
  CASE WHEN g THEN COALESCE(grade, grade_percentage::VARCHAR) ELSE grade END AS grade,
  CASE WHEN g THEN COALESCE(percentage_cgpa, grade_percentage::VARCHAR) ELSE percentage_cgpa END AS percentage_cgpa
FROM (SELECT *, user_id IS NULL OR institution IS NULL OR university_college IS NULL AS g FROM candidate_education)
"""


def write_skill_and_certification_backfill(spark: SparkSession, skills: DataFrame, entries: DataFrame,
                                           out: str | None = None) -> DataFrame:
    """Fill legacy skill rows and certification entries, write the next tables of both, and list
    the rows.  Entries of other sections stay as they are."""
    certificates = backfill_skills_and_certifications(
        entries.filter("section = 'certifications'"), "certifications", None)
    written = write_tables(spark, new_output_dir(spark, "skills_and_certifications", out), {
        "candidate_skills": backfill_skills_and_certifications(skills, "skills", None),
        "resume_entries": certificates.unionByName(entries.filter("section != 'certifications'"))})
    return written["candidate_skills"].select(
        F.lit("skill").alias("kind"), "id", "user_id", F.lit(None).cast("string").alias("name"),
        F.col("created_at").alias("stamp")).unionByName(
        written["resume_entries"].filter("section = 'certifications'").select(
            F.lit("certification").alias("kind"), "id", "user_id", "name", F.col("updated_at").alias("stamp")))
