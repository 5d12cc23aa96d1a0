"""Which accounts belong together, and which jobs to offer to which candidates.

All jobs here compare rows of a table with each other without looking at every pair:
duplicates meet through the address or number they share, similar jobs through their
applicants, preferences through a short piece of text that a fitting job must hold, and posts
and candidates through the skills asked for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.components import connected_components
from hirelake.functions.ordering import attach_group_values, first_rows_per_group, number_rows
from hirelake.functions.text import plain_text
from hirelake.operators.changes import replay_job_posts
from hirelake.plans.outputs import materialize
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed


# --- duplicate accounts --------------------------------------------------------------

def shared_keys(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """user_id and every ``key`` (an email, or a phone number's digits) of each account."""
    digits = lambda phone: F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))
    own = users.select(F.col("id").alias("user_id"), F.explode(F.array(
        F.concat(F.lit("email "), plain_text(F.col("email"))), F.concat(F.lit("phone "), digits(F.col("phone"))))).alias("key"))
    known = users.select(F.col("id").alias("user_id")).distinct()
    stored = profiles.select("user_id", F.concat(F.lit("phone "), digits(F.col("phone"))).alias("key")).join(
        known, "user_id", "left_semi")
    return own.unionByName(stored).filter("key is not null")


def duplicate_accounts(spark: SparkSession, source) -> DataFrame:
    """Groups of accounts connected by shared emails or phone numbers."""
    t = catalog(spark, source)
    # Linking all accounts of a key to its smallest one connects them as well as every pair would.
    linked = attach_group_values(shared_keys(t.table("users"), t.table("user_profiles")), ["key"], {"first": F.min("user_id")})
    found = connected_components(linked.select(F.col("user_id").alias("u"), F.col("first").alias("v")))
    members = found.select(F.col("u").alias("user_id"), F.col("root").alias("group_id"))
    members = members.unionByName(members.select(F.col("group_id").alias("user_id"), "group_id").distinct())
    return attach_group_values(members, ["group_id"], {"accounts": F.count(F.lit(1))})


DUPLICATE_ACCOUNTS_SQL = r"""
WITH RECURSIVE phones AS (
  SELECT id, phone FROM users UNION ALL
  SELECT u.id, p.phone FROM user_profiles p JOIN users u ON u.id = p.user_id),
keys AS (
  SELECT id, 'e' || lower(trim(email, E' \t\n\r')) k FROM users WHERE trim(email, E' \t\n\r') <> '' UNION
  SELECT id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM phones WHERE regexp_matches(phone, '[0-9]')),
links AS (SELECT DISTINCT a.id a, b.id b FROM keys a JOIN keys b USING (k)),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS user_id, MIN(b) AS group_id, COUNT(*) AS accounts FROM reach GROUP BY a HAVING COUNT(*) > 1
"""


# --- recommended jobs ----------------------------------------------------------------

def job_neighbours(applied: DataFrame, active: DataFrame, n: int, block: int = 1000) -> DataFrame:
    """job_id, neighbour and likeness: each job's ``n`` most alike ``active`` jobs.

    ``applied`` holds distinct (candidate_id, job_id).  Jobs meet at candidates who applied to
    both.  The jobs of one candidate are dealt into blocks of about ``block``, and every two blocks meet
    in a place of their own, so no task gets all pairs of a busy candidate."""
    sized = attach_group_values(applied, ["job_id"], {"size": F.count(F.lit(1))})
    sized = attach_group_values(sized, ["candidate_id"], {"_jobs": F.count(F.lit(1))})
    blocks = F.ceil(F.col("_jobs") / block).cast("int")
    own = F.pmod(F.hash("job_id"), blocks)
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    left = sized.select("candidate_id", "job_id", "size", own.alias("row"), every.alias("column"))
    right = sized.join(active, "job_id", "left_semi").select(
        "candidate_id", F.col("job_id").alias("neighbour"), F.col("size").alias("other_size"),
        own.alias("column"), every.alias("row"))
    shared = (left.join(right, ["candidate_id", "row", "column"]).filter("job_id != neighbour")
              .groupBy("job_id", "neighbour", "size", "other_size").agg(F.count(F.lit(1)).alias("both")))
    alike = shared.select("job_id", "neighbour", (F.col("both") / (F.col("size") + F.col("other_size") - F.col("both")))
                          .alias("likeness"))
    return first_rows_per_group(alike, ["job_id"], [F.desc("likeness"), F.asc("neighbour")], n).drop("position")


def recommend_jobs(spark: SparkSession, source, n: int = 20, k: int = 10) -> DataFrame:
    """For each candidate, the active jobs most alike to those they applied to."""
    t = catalog(spark, source)
    jobs = t.table("jobs")
    applied = materialize(t.table("job_applications").select("candidate_id", "job_id").distinct()
                          .join(jobs.select(F.col("id").alias("job_id")), "job_id", "left_semi"), "applied")
    active = jobs.filter("status = 'active'").select(F.col("id").alias("job_id"))
    near = job_neighbours(applied, active, n)
    scored = applied.join(near, "job_id").groupBy("candidate_id", F.col("neighbour").alias("job_id")).agg(
        F.max("likeness").alias("score")).join(applied, ["candidate_id", "job_id"], "left_anti")
    return first_rows_per_group(scored, ["candidate_id"], [F.desc("score"), F.asc("job_id")], k).select(
        "candidate_id", "position", "job_id", "score")


RECOMMEND_JOBS_SQL = """
WITH a AS (SELECT DISTINCT candidate_id c, job_id j FROM job_applications JOIN jobs ON jobs.id = job_id),
s AS (SELECT j, COUNT(*) n FROM a GROUP BY j),
p AS (SELECT x.j, y.j o, COUNT(*) m FROM a x JOIN a y ON x.c = y.c AND x.j <> y.j
      WHERE y.j IN (SELECT id FROM jobs WHERE status = 'active') GROUP BY ALL),
l AS (SELECT p.j, p.o, p.m / (s.n + t.n - p.m) AS v FROM p JOIN s ON s.j = p.j JOIN s t ON t.j = p.o),
near AS (SELECT * FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY j ORDER BY v DESC, o) <= 20),
r AS (SELECT a.c, near.o, MAX(v) v FROM a JOIN near USING (j)
      WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.c = a.c AND b.j = near.o) GROUP BY ALL)
SELECT c AS candidate_id, ROW_NUMBER() OVER (PARTITION BY c ORDER BY v DESC, o)::INTEGER AS position, o AS job_id, v AS score
FROM r QUALIFY position <= 10
"""


# --- job alerts ----------------------------------------------------------------------

# What a preference is held against, and whether the job's text must equal it or only hold it.
PREFERENCES = {"preferred_job_role": ("title", False), "preferred_location": ("location", False),
               "preferred_job_type": ("job_type", True), "preferred_industry": ("industry", True)}
GRAM = 3


def _grams(text: Column, sizes: range | Column) -> Column:
    """The distinct pieces of a text, of each of the given sizes."""
    pieces = lambda size: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))),
                                      lambda at: F.substring(text, at, size))
    if isinstance(sizes, range):
        return F.array_distinct(F.flatten(F.array(*[pieces(F.lit(size)) for size in sizes])))
    return F.array_distinct(pieces(sizes))


def _keys(column: str, text: Column, equal: bool, asked: bool) -> Column:
    """Strings by which a preference finds jobs: any of a preference's keys is among those of
    every job that fits it."""
    if equal:
        found = F.array(text)
    else:
        found = _grams(text, F.least(F.length(text), F.lit(GRAM)) if asked else range(1, GRAM + 1))
    tagged = F.transform(found, lambda piece: F.concat(F.lit(column + " "), piece))
    return F.when(text.isNotNull(), tagged).otherwise(F.array().cast("array<string>"))


def fitting_jobs(wishes: DataFrame, jobs: DataFrame) -> DataFrame:
    """wish and the ``depth`` newest jobs (job_id, job_title, created_at) that fit it.

    ``wishes`` holds wish (a key), depth and the four preferences; ``jobs`` holds id, job_title, created_at
    and the four texts they are held against, in plain text.  Jobs alike in all texts are matched as one.
    A wish looks up the rarest of its keys only, and what is found is compared in full."""
    texts = [text for text, _ in PREFERENCES.values()]
    kinds = jobs.groupBy(*texts).agg(F.min("id").alias("kind"))
    listed = kinds.select("kind", *texts, F.explode(F.array_distinct(F.concat(
        *[_keys(text, F.col(text), equal, False) for text, equal in PREFERENCES.values()]))).alias("key"))
    common = listed.groupBy("key").agg(F.count(F.lit(1)).alias("jobs"))
    asked = wishes.select("wish", F.explode(F.concat(
        *[_keys(text, F.col(wanted), equal, True) for wanted, (text, equal) in PREFERENCES.items()])).alias("key"))
    # A key that no job has is the rarest of all.
    rarest = asked.join(common, "key", "left").groupBy("wish").agg(
        F.min_by("key", F.struct(F.coalesce("jobs", F.lit(0)), "key")).alias("key"))
    fits = F.lit(True)
    for wanted, (text, equal) in PREFERENCES.items():
        same = F.col(text) == F.col(wanted) if equal else F.contains(F.col(text), F.col(wanted))
        fits = fits & (F.col(wanted).isNull() | F.coalesce(same, F.lit(False)))
    found = wishes.join(rarest, "wish").join(listed, "key").filter(fits).select("wish", "depth", "kind")

    grouped = attach_group_values(jobs, texts, {"kind": F.min("id")})
    newest = [F.desc("created_at"), F.asc("job_id")]
    ranked = number_rows(grouped.select("kind", F.col("id").alias("job_id"), "job_title", "created_at"), newest, ["kind"], "age")
    offered = found.join(ranked, "kind").filter("age <= depth").withColumn("part", F.pmod(F.hash("job_id"), F.lit(64)))
    # Each part of a wish's jobs is cut to its depth before they come together.
    for group in (["wish", "part"], ["wish"]):
        offered = first_rows_per_group(offered.drop("position"), group, newest, 1 << 30).filter("position <= depth")
    return offered.select("wish", "job_id", "job_title", "created_at")


def job_alerts(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The newest active jobs that fit each actively looking candidate's preferences."""
    t = catalog(spark, source)
    names = list(PREFERENCES)
    profile = t.table("user_profiles").groupBy("user_id").agg(F.max_by(
        F.struct("is_actively_looking", *[plain_text(F.col(c)).alias(c) for c in names]), F.struct("updated_at", "id")).alias("p"))
    looking = t.table("users").filter("role = 'candidate' and status = 'active'").select(F.col("id").alias("user_id")).distinct()
    applied = t.table("job_applications").select(F.col("candidate_id").alias("user_id"), "job_id").distinct()
    # Whoever applied to m jobs needs up to m more offers; rounding m up keeps wishes few.
    many = applied.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    depth = (k + F.when(F.col("m") > 0, F.pow(F.lit(2), F.length(F.bin("m")))).otherwise(0)).cast("long").alias("depth")
    seekers = (profile.join(looking, "user_id", "left_semi").select("user_id", "p.*")
               .filter(F.col("is_actively_looking") & F.coalesce(*names).isNotNull())
               .join(many, "user_id", "left").select("user_id", *names, depth))
    seekers = materialize(attach_group_values(seekers, [*names, "depth"], {"wish": F.min("user_id")}), "seekers")
    wishes = seekers.filter("user_id = wish").drop("user_id")
    industries = t.table("industries").select(F.col("id").alias("industry_id"), plain_text(F.col("name")).alias("industry"))
    jobs = materialize(t.table("jobs").filter("status = 'active'").join(industries, "industry_id", "left").select(
        "id", F.col("title").alias("job_title"), "created_at", "industry",
        *[plain_text(F.col(c)).alias(c) for c in ("title", "location", "job_type")]), "open-jobs")
    offers = seekers.select("user_id", "wish").join(fitting_jobs(wishes, jobs), "wish").join(
        applied, ["user_id", "job_id"], "left_anti")
    return first_rows_per_group(offers, ["user_id"], [F.desc("created_at"), F.asc("job_id")], k).select(
        "user_id", "position", "job_id", F.col("job_title").alias("title"))


JOB_ALERTS_SQL = r"""
WITH p AS (
  SELECT user_id, is_actively_looking, nullif(lower(trim(preferred_job_role, E' \t\n\r')), '') r,
         nullif(lower(trim(preferred_location, E' \t\n\r')), '') l, nullif(lower(trim(preferred_job_type, E' \t\n\r')), '') t,
         nullif(lower(trim(preferred_industry, E' \t\n\r')), '') i
  FROM user_profiles QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_at DESC, id DESC) = 1),
c AS (SELECT p.* FROM p JOIN users u ON u.id = p.user_id
      WHERE u.role = 'candidate' AND u.status = 'active' AND is_actively_looking AND COALESCE(r, l, t, i) IS NOT NULL),
j AS (SELECT jobs.*, industries.name industry FROM jobs LEFT JOIN industries ON industries.id = industry_id
      WHERE status = 'active')
SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY j.created_at DESC, j.id)::INTEGER AS position, j.id AS job_id, title
FROM c JOIN j ON (r IS NULL OR contains(lower(title), r)) AND (l IS NULL OR contains(lower(location), l))
  AND (t IS NULL OR lower(trim(job_type, E' \t\n\r')) = t) AND (i IS NULL OR lower(trim(industry, E' \t\n\r')) = i)
WHERE NOT EXISTS (SELECT 1 FROM job_applications a WHERE a.candidate_id = user_id AND a.job_id = j.id)
QUALIFY position <= 10
"""


# --- candidates to invite ------------------------------------------------------------

MATCH = 1 << 30  # one skill outweighs any sum of years


def _best_in_block(wanted: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of these holders for each search, by skills matched, then years, then user_id."""
    none = np.zeros(0, np.int64)
    held = held.sort_values("user_id", ignore_index=True)
    n = len(held)
    skill, tenths = (np.concatenate([none, *held[c]]) for c in ("skill_ids", "tenths"))
    order = np.argsort(skill, kind="stable")
    names, starts = np.unique(skill[order], return_index=True)
    users = np.repeat(np.arange(n), held["skill_ids"].map(len).astype(int))[order]
    lists = dict(zip(names.tolist(), zip(np.split(users, starts[1:]), np.split(MATCH + tenths[order], starts[1:]))))
    points, searches, tops = np.zeros(n, np.int64), [], [none]
    for search, skills in zip(wanted["search"], wanted["skills"]):
        found = [lists[s] for s in skills.tolist() if s in lists]
        if not found:
            continue
        for holders, worth in found:
            points[holders] += worth
        # A holder is listed once for each skill matched, so the k best are among the first k * len(found).
        listed = np.concatenate([holders for holders, _ in found])
        ranks, most = points[listed] * n + (n - 1 - listed), k * len(found)
        points[listed] = 0
        if len(ranks) > most:
            ranks = np.partition(ranks, -most)[-most:]
        tops.append(np.unique(ranks)[::-1][:k])
        searches.append(np.full(len(tops[-1]), search))
    top = np.concatenate(tops)
    score = top // max(n, 1)
    matched = (score + MATCH // 2) // MATCH
    return pd.DataFrame({"search": np.concatenate([none, *searches]), "user_id": held["user_id"].to_numpy()[n - 1 - top % max(n, 1)],
                         "matched": matched, "tenths": score - matched * MATCH})


def best_holders(wanted: DataFrame, holders: DataFrame, k: int, searches: int = 10_000, users: int = 100_000) -> DataFrame:
    """search, position, user_id, matched and years: the ``k`` holders who cover the ``skills`` of each ``search``
    best.  ``holders`` has one row per user_id and skill_id, with years to one decimal place.

    Both sides are dealt into blocks of about ``searches`` and ``users``, and every two blocks meet in a place of
    their own.  Only the ``k`` best of a block leave it, never all who hold a skill."""
    held = materialize(holders.groupBy("user_id").agg(F.collect_list(
        F.struct(F.col("skill_id").cast("long").alias("skill_id"), (F.col("years") * 10).cast("long").alias("tenths"))).alias("held"))
        .select("user_id", F.col("held.skill_id").alias("skill_ids"), "held.tenths"), "holders")
    rows, columns = (F.lit(df.count() // size + 1).cast("int") for df, size in ((wanted, searches), (held, users)))
    left = wanted.select("search", "skills", F.pmod(F.xxhash64("search"), rows).cast("int").alias("row"),
                         F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"))
    right = held.select("*", F.pmod(F.xxhash64("user_id"), columns).cast("int").alias("column"),
                        F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"))
    best = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInPandas(
        lambda some, others: _best_in_block(some, others, k), "search long, user_id string, matched int, tenths long")
    return first_rows_per_group(best.withColumn("years", (F.col("tenths").cast("decimal(14,0)") / 10).cast("decimal(14,1)")),
                                ["search"], [F.desc("matched"), F.desc("years"), F.asc("user_id")], k).drop("tenths")


def match_candidates(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """For each job posted in the log, the actively looking candidates who best cover its skills."""
    t = catalog(spark, source)
    no_jobs = spark.createDataFrame([], "id string")
    _, job_skills, _, posted = replay_job_posts(no_jobs, t.table("companies"), feed(t, "job_post"))
    # Posts that ask for the same skills share one search.
    asked = posted.join(job_skills.select(F.col("job_id").alias("id"), "skill_id"), "id").groupBy("seq").agg(
        F.sort_array(F.collect_set("skill_id")).alias("skills"))
    posts = materialize(asked, "asked_skills")
    looking = (t.table("users").filter("role = 'candidate' and status = 'active'").select(F.col("id").alias("user_id"))
               .join(t.table("user_profiles").filter("is_actively_looking"), "user_id", "left_semi"))
    holders = t.table("candidate_skills").join(looking, "user_id", "left_semi").groupBy("user_id", "skill_id").agg(
        F.max(F.coalesce("years_of_experience", F.lit(0))).alias("years"))
    searches = materialize(posts.groupBy("skills").agg(F.min("seq").alias("search")), "searches")
    found = best_holders(searches, holders, k)
    return posts.join(searches, "skills").join(found, "search").select("seq", "position", "user_id", "matched", F.size("skills").alias("required"), "years")


MATCH_CANDIDATES_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) seq, actor_id, body['skill_ids'] AS ids FROM api_events WHERE kind = 'job_post'),
s AS (SELECT DISTINCT seq, TRY_CAST(trim(x) AS INTEGER) AS skill_id
      FROM (SELECT seq, unnest(string_split(ids, ',')) AS x FROM e WHERE actor_id IN (SELECT owner_id FROM companies))
      WHERE regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(x) AS INTEGER) IS NOT NULL),
c AS (SELECT user_id, skill_id, MAX(COALESCE(years_of_experience, 0)) AS y FROM candidate_skills
      WHERE user_id IN (SELECT id FROM users WHERE role = 'candidate' AND status = 'active')
        AND user_id IN (SELECT user_id FROM user_profiles WHERE is_actively_looking) GROUP BY ALL),
m AS (SELECT seq, user_id, COUNT(*)::INTEGER AS matched, SUM(y)::DECIMAL(14, 1) AS years FROM s JOIN c USING (skill_id) GROUP BY ALL)
SELECT seq, ROW_NUMBER() OVER (PARTITION BY seq ORDER BY matched DESC, years DESC, user_id)::INTEGER AS position, user_id, matched,
       (SELECT COUNT(*) FROM s WHERE s.seq = m.seq)::INTEGER AS required, years
FROM m QUALIFY position <= 20
"""
