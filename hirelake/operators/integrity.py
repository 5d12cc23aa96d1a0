"""Declared-rule checks Spark does not enforce on Parquet snapshots.

One output row per (table, row_id, rule, column) violated: NOT NULL, enum
domains, rating ranges, unique keys (every row sharing a non-NULL key with
another row; keys containing NULL never collide) and foreign keys (a
non-NULL reference with no parent).  Duplicate keys are found with a grouped
count (partial aggregation) and joined back; dangling references with an
anti join against the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.catalog import catalog

NOT_NULL = [
    ("users", ["email", "role", "status"]),
    ("jobs", ["company_id", "title"]),
    ("company_reviews", ["overall_rating"]),
]

# Enumerated domains (exact case).
ENUMS = [
    ("users", "role", ["candidate", "employer", "recruiter", "admin", "super_admin"]),
    ("users", "status", ["active", "inactive", "suspended", "pending_verification"]),
    ("jobs", "status", ["draft", "active", "closed", "expired"]),
    ("jobs", "job_type", ["full_time", "part_time", "contract", "freelance", "internship"]),
    ("job_applications", "status", ["applied", "reviewing", "shortlisted", "interview_scheduled",
                                    "rejected", "hired", "withdrawn"]),
]

RATING_COLUMNS = ["overall_rating", "work_culture", "salary_benefits", "career_growth",
                  "management", "work_life_balance", "interview_experience"]

UNIQUE_KEYS = [
    ("users", ["email"]),
    ("user_profiles", ["user_id"]),
    ("job_applications", ["candidate_id", "job_id"]),
    ("company_reviews", ["company_id", "user_id"]),
    ("candidate_skills", ["user_id", "skill_id"]),
]

# (child table, column, parent table); the parent key is always ``id``.
REFERENCES = [
    ("user_profiles", "user_id", "users"),
    ("companies", "owner_id", "users"),
    ("companies", "industry_id", "industries"),
    ("jobs", "company_id", "companies"),
    ("jobs", "industry_id", "industries"),
    ("job_applications", "candidate_id", "users"),
    ("job_applications", "job_id", "jobs"),
    ("company_reviews", "company_id", "companies"),
    ("company_reviews", "user_id", "users"),
    ("candidate_skills", "user_id", "users"),
    ("candidate_skills", "skill_id", "skills"),
]


def _violations(rows: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table"), F.col("id").cast("string").alias("row_id"),
                       F.lit(rule).alias("rule"), F.lit(column).alias("column"))


def violations(t) -> DataFrame:
    parts = []
    for table, cols in NOT_NULL:
        df = t.table(table)
        parts += [_violations(df.filter(F.col(c).isNull()), table, "not_null", c) for c in cols]
    for table, col, values in ENUMS:
        df = t.table(table)
        parts.append(_violations(df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)),
                                 table, "enum", col))
    reviews = t.table("company_reviews")
    parts += [_violations(reviews.filter(~F.col(c).between(1, 5)), "company_reviews", "range", c)
              for c in RATING_COLUMNS]
    for table, key in UNIQUE_KEYS:
        df = t.table(table)
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        keyed = df.filter(complete)
        repeated = keyed.groupBy(*key).count().filter(F.col("count") > 1).drop("count")
        parts.append(_violations(keyed.join(repeated, key, "left_semi"), table, "unique",
                                 ",".join(key)))
    for child, col, parent in REFERENCES:
        df = t.table(child).filter(F.col(col).isNotNull())
        parents = t.table(parent).select(F.col("id").alias("_pid")).distinct()
        parts.append(_violations(df.join(parents, df[col] == parents["_pid"], "left_anti"),
                                 child, "reference", col))
    return reduce(DataFrame.unionByName, parts)


def integrity_report(spark: SparkSession, source) -> DataFrame:
    """Every row that breaks a declared rule."""
    return violations(catalog(spark, source))


def _sql() -> str:
    q = []
    for table, cols in NOT_NULL:
        q += [f"SELECT '{table}', id::VARCHAR, 'not_null', '{c}' FROM {table} WHERE {c} IS NULL"
              for c in cols]
    for table, col, values in ENUMS:
        listed = ", ".join(f"'{v}'" for v in values)
        q.append(f"SELECT '{table}', id::VARCHAR, 'enum', '{col}' FROM {table} "
                 f"WHERE {col} IS NOT NULL AND {col} NOT IN ({listed})")
    q += [f"SELECT 'company_reviews', id::VARCHAR, 'range', '{c}' FROM company_reviews "
          f"WHERE {c} NOT BETWEEN 1 AND 5" for c in RATING_COLUMNS]
    for table, key in UNIQUE_KEYS:
        cols = ", ".join(key)
        notnull = " AND ".join(f"{k} IS NOT NULL" for k in key)
        q.append(f"SELECT '{table}', id::VARCHAR, 'unique', '{','.join(key)}' FROM "
                 f"(SELECT id, COUNT(*) OVER (PARTITION BY {cols}) n FROM {table} "
                 f"WHERE {notnull}) WHERE n > 1")
    for child, col, parent in REFERENCES:
        q.append(f"SELECT '{child}', id::VARCHAR, 'reference', '{col}' FROM {child} c "
                 f"WHERE {col} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM {parent} p WHERE p.id = c.{col})")
    return "\nUNION ALL\n".join(q)


INTEGRITY_REPORT_SQL = _sql()
