"""Everything an account owns: moved when accounts are merged, gathered when a user asks for it.

Which tables hold rows of a user, and in which columns, is what deleting an account goes by too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.ordering import attach_group_values
from hirelake.operators.backfill import BLOCKING_EDGES, CASCADE_EDGES
from hirelake.operators.matching import duplicate_accounts
from hirelake.plans.outputs import materialize, write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog

OWNER_COLUMNS = {child: columns for child, columns, parent in CASCADE_EDGES + BLOCKING_EDGES if parent == "users"}

# What an account may have only once; tables not named here may hold any number of rows.
ONE_ROW_PER = {
    "user_profiles": "''",
    "candidate_skills": "CAST(skill_id AS STRING)",
    "job_applications": "job_id",
    "company_reviews": "company_id",
    "resume_entries": "CASE WHEN section = 'languages' THEN language END",
}


# --- merging accounts ------------------------------------------------------------------

def passed_rows(rows: DataFrame, owner: Column, key: str | None, groups: DataFrame) -> DataFrame:
    """id, from_user, to_user and kept for every row that passes to the account that stays.

    ``groups`` holds user_id and the group_id of the account that stays.  Of rows with one ``key`` the
    staying account's own is kept, else the one with the smallest id; a NULL key is never shared."""
    held = rows.select("id", owner.alias("from_user"), F.expr(key or "CAST(NULL AS STRING)").alias("key")).join(
        groups.select(F.col("user_id").alias("from_user"), F.col("group_id").alias("to_user")), "from_user")
    own = F.col("from_user") == F.col("to_user")
    if key is None:
        return held.filter(~own).select("id", "from_user", "to_user", F.lit(True).alias("kept"))
    held = attach_group_values(held, ["to_user", "key"], {"_own": F.max(own), "_first": F.min(F.when(~own, F.col("id")))})
    kept = F.col("key").isNull() | (~F.col("_own") & (F.col("id") == F.col("_first")))
    return held.filter(~own).select("id", "from_user", "to_user", kept.alias("kept"))


def merge_accounts(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Merge the accounts of one person into the one with the smallest id and write new snapshots
    of users and of all tables that hold rows of theirs; list the rows that changed hands."""
    t = catalog(spark, source)
    groups = materialize(duplicate_accounts(spark, t).select("user_id", "group_id"), "account_groups")
    passed = materialize(reduce(DataFrame.unionByName, [
        passed_rows(t.table(name), F.coalesce(*columns), ONE_ROW_PER.get(name), groups).select(
            F.lit(name).alias("table"), "id", "from_user", "to_user", "kept")
        for name, columns in OWNER_COLUMNS.items()]), "passed_rows")
    users = t.table("users")
    merged = {"users": users.join(groups.filter("user_id != group_id"), F.col("id") == F.col("user_id"), "left_anti")}
    for name, columns in OWNER_COLUMNS.items():
        rows = t.table(name)
        moves = passed.filter(F.col("table") == name).select(
            F.col("id").alias("_id"), F.col("from_user").alias("_from"), F.col("to_user").alias("_to"), F.col("kept").alias("_kept"))
        renamed = {c: F.when(F.col(c) == F.col("_from"), F.col("_to")).otherwise(F.col(c)) for c in columns}
        merged[name] = (rows.join(moves, F.col("id") == F.col("_id"), "left").filter(F.coalesce("_kept", F.lit(True)))
                        .withColumns(renamed).select(*rows.columns))
    written = write_tables(spark, new_output_dir(spark, "merged_accounts", out), {**merged, "passed": passed})
    return written["passed"]


def _merge_sql() -> str:
    owners = {"user_profiles": "user_id", "candidate_skills": "user_id", "company_reviews": "user_id", "payment_orders": "user_id",
              "job_applications": "candidate_id", "companies": "owner_id"}
    rows = "\n  UNION ALL ".join(
        f"SELECT '{name}' AS t, id, {owners.get(name, 'COALESCE(user_id, candidate_id)')} AS u, {ONE_ROW_PER.get(name, 'NULL')} AS k FROM {name}"
        for name in [*owners, "candidate_experience", "candidate_education", "resume_entries"])
    return f"""
WITH r AS (
  {rows}),
h AS (SELECT r.*, g.group_id AS g FROM r JOIN duplicate_accounts g ON g.user_id = u)
SELECT t AS "table", id, u AS from_user, g AS to_user, k IS NULL OR NOT EXISTS (
  SELECT 1 FROM h o WHERE o.t = h.t AND o.g = h.g AND o.k = h.k AND (o.u = o.g OR o.id < h.id)) AS kept
FROM h WHERE u <> g
"""


# Reads the groups from a view named duplicate_accounts.
MERGE_ACCOUNTS_SQL = _merge_sql()


# --- a user's own data -------------------------------------------------------------------

SECRET_COLUMNS = ["password_hash"]
SECRET_BODY_KEYS = r"(?i)password|otp|token|^code$"


def _as_json(rows: DataFrame) -> Column:
    """A row as a JSON object with all its columns, without anything that lets one log in."""
    shown = [F.map_filter(c, lambda key, _: ~key.rlike(SECRET_BODY_KEYS)).alias(c) if kind.startswith("map") else F.col(c)
             for c, kind in rows.dtypes if c not in SECRET_COLUMNS]
    return F.to_json(F.struct(*shown), {"ignoreNullFields": "false"})


def personal_rows(t) -> DataFrame:
    """user_id, table, id and the JSON text of every row that names a user, be there such a user or not.
    Repeated deliveries of a request are repeated here."""
    parts = [rows.select(F.coalesce(*columns).alias("user_id"), F.lit(name).alias("table"), "id", _as_json(rows).alias("row"))
             for name, columns in {"users": ["id"], **OWNER_COLUMNS}.items() for rows in [t.table(name)]]
    log = t.table("api_events")
    asked = log.select("actor_id", F.col("body")["email"].alias("email"), F.lit("api_events").alias("table"),
                       F.col("seq").cast("string").alias("id"), _as_json(log).alias("row"))
    # Requests name their user; what comes without one is found by its address.
    known = t.table("users").select(F.col("id").alias("user_id"), "email").distinct()
    parts += [asked.select(F.col("actor_id").alias("user_id"), "table", "id", "row"),
              asked.filter("actor_id is null").join(known, "email").select("user_id", "table", "id", "row")]
    return reduce(DataFrame.unionByName, parts).filter("user_id is not null")


def account_documents(rows: DataFrame) -> DataFrame:
    """One JSON document (``value``) for each existing user, with their personal ``rows`` by table."""
    names = sorted(["users", "api_events", *OWNER_COLUMNS])
    # Dealt out by user first, so that the texts are moved once and gathered where they arrive.
    held = rows.repartition("user_id").groupBy("user_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("table") == name, F.struct("id", "row")))).alias(name) for name in names])
    once = F.filter("api_events", lambda r, i: (i == 0) | ~r["id"].eqNullSafe(F.get("api_events", i - 1)["id"]))
    sections = [F.when(F.size(name) > 0, F.concat(F.lit(f'"{name}":['), F.array_join(F.col(name)["row"], ","), F.lit("]")))
                for name in names]
    return held.filter(F.size("users") > 0).withColumn("api_events", once).select(
        F.concat(F.lit("{"), F.concat_ws(",", *sections), F.lit("}")).alias("value"))


def export_account_data(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write one JSON document a user (a line of ``documents``, compressed by gzip) with every row the
    service holds about them, by table, and list the ids of those rows."""
    t = catalog(spark, source)
    folder = new_output_dir(spark, "account_data", out)
    rows = personal_rows(t)
    account_documents(rows).write.option("compression", "gzip").text(f"{folder}/documents")
    # The ids are read anew, without the texts.
    users = t.table("users").select(F.col("id").alias("user_id"))
    ids = rows.select("user_id", "table", "id").join(users, "user_id", "left_semi").groupBy("user_id", "table").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    once = F.when(F.col("table") == "api_events", F.array_distinct("ids")).otherwise(F.col("ids"))
    written = write_tables(spark, folder, {"contents": ids.withColumn("ids", once)})
    return written["contents"]


EXPORT_ACCOUNT_DATA_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, actor_id, body['email'] AS email FROM api_events),
r AS (
  SELECT id AS u, 'users' AS t, id FROM users
  UNION ALL SELECT user_id, 'user_profiles', id FROM user_profiles
  UNION ALL SELECT user_id, 'candidate_skills', id FROM candidate_skills
  UNION ALL SELECT user_id, 'company_reviews', id FROM company_reviews
  UNION ALL SELECT user_id, 'payment_orders', id FROM payment_orders
  UNION ALL SELECT candidate_id, 'job_applications', id FROM job_applications
  UNION ALL SELECT owner_id, 'companies', id FROM companies
  UNION ALL SELECT COALESCE(user_id, candidate_id), 'candidate_experience', id FROM candidate_experience
  UNION ALL SELECT COALESCE(user_id, candidate_id), 'candidate_education', id FROM candidate_education
  UNION ALL SELECT COALESCE(user_id, candidate_id), 'resume_entries', id FROM resume_entries
  UNION ALL SELECT actor_id, 'api_events', seq::VARCHAR FROM e WHERE actor_id IS NOT NULL
  UNION ALL SELECT users.id, 'api_events', seq::VARCHAR FROM e JOIN users USING (email) WHERE actor_id IS NULL)
SELECT u AS user_id, t AS "table", list(id ORDER BY id) AS ids FROM r WHERE u IN (SELECT id FROM users) GROUP BY ALL
"""
