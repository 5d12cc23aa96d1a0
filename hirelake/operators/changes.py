"""Change requests from the event log applied to snapshot tables.

Every request kind becomes ``(snapshot, events) -> (new snapshot, rejects)``,
equal to applying the requests one by one in ``seq`` order:

* validation happens before a winner is picked, so an invalid request never
  hides a valid earlier one;
* "last write wins" is a ``max_by(..., seq)`` per key, "first wins" a
  ``min_by``; both aggregate partially on the map side, so a hot key is
  reduced before the shuffle;
* the winners are merged into the snapshot with a keyed outer join.

Updates replace every listed field (a missing body key becomes NULL) and
updates or deletes that match nothing are silent no-ops.  New rows get ids
derived from the event's seq, so a replay produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.ordering import attach_group_values, number_rows
from hirelake.functions.text import blank_to_null
from hirelake.functions.values import as_bool, as_date, as_decimal, as_int, body
from hirelake.operators.companies import owner_company_table
from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed, with_reason

APPLICATION_STATUSES_SET_BY_EMPLOYERS = [
    "reviewing", "shortlisted", "interview_scheduled", "rejected", "hired"]

# Request kinds by the area that may issue them, and the roles allowed there.
AREA_KINDS = {
    "candidate": ["job_save", "job_unsave", "application_submit", "review_submit",
                  "profile_update", "skill_change"],
    "employer": ["application_status", "job_post", "job_update", "company_update",
                 "review_respond"],
    "moderation": ["review_moderate"],
}
AREA_ROLES = {
    "candidate": ["candidate"],
    "employer": ["employer", "recruiter", "admin", "super_admin"],
    "moderation": ["admin", "super_admin"],
}


def event_uuid(prefix: str, seq: Column | None = None) -> Column:
    """A stable UUID-shaped id for the row an event creates (md5 of kind and seq)."""
    h = F.md5(F.concat(F.lit(prefix + ":"), (seq if seq is not None else F.col("seq"))
                       .cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _split(events: DataFrame, valid: Column, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) by a validity predicate; NULL counts as invalid."""
    valid = F.coalesce(valid, F.lit(False))
    return events.filter(valid), with_reason(events.filter(~valid), reason)


def _commit(spark: SparkSession, job: str, out: str | None,
            tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return write_tables(spark, new_output_dir(spark, job, out), tables)


# --- saved jobs ----------------------------------------------------------------------

def replay_saved_jobs(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved (user, job) pairs after replaying save/unsave requests from none.

    A pair is saved when a save follows its last unsave; saved_at is the time of
    the first such save (a save of an already saved job changes nothing)."""
    ev = events.filter(F.col("kind").isin("job_save", "job_unsave"))
    good, rejects = _split(ev, F.col("actor_id").isNotNull() & F.col("target_id").isNotNull(),
                           F.lit("missing_user_or_job"))
    last_unsave = F.max(F.when(F.col("kind") == "job_unsave", F.col("seq")))
    live = (attach_group_values(good, ["actor_id", "target_id"], {"_last_unsave": last_unsave})
            .filter((F.col("kind") == "job_save")
                    & (F.col("_last_unsave").isNull() | (F.col("seq") > F.col("_last_unsave")))))
    saved = live.groupBy(F.col("actor_id").alias("user_id"), F.col("target_id").alias("job_id")
                         ).agg(F.min_by("received_at", "seq").alias("saved_at"))
    return saved, rejects


def apply_saved_job_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Replay save/unsave requests into the saved-jobs table (first save time kept)."""
    t = catalog(spark, source)
    saved, rejects = replay_saved_jobs(feed(t, "job_save", "job_unsave"))
    written = _commit(spark, "saved_jobs", out, {"saved_jobs": saved, "rejects": rejects})
    return written["saved_jobs"]


APPLY_SAVED_JOB_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM api_events WHERE kind IN ('job_save', 'job_unsave')
           AND actor_id IS NOT NULL AND target_id IS NOT NULL),
u AS (SELECT actor_id, target_id, MAX(seq) FILTER (WHERE kind = 'job_unsave') lu
      FROM e GROUP BY 1, 2)
SELECT e.actor_id AS user_id, e.target_id AS job_id, arg_min(e.received_at, e.seq) AS saved_at
FROM e JOIN u USING (actor_id, target_id)
WHERE e.kind = 'job_save' AND (u.lu IS NULL OR e.seq > u.lu)
GROUP BY 1, 2
"""


# --- profiles ------------------------------------------------------------------------

PROFILE_FIELDS = ["first_name", "last_name", "headline", "location", "date_of_birth",
                  "expected_salary", "notice_period_days", "is_actively_looking",
                  "resume_template"]


def profile_values() -> list[Column]:
    """Typed profile fields from an update body (missing key or bad text: NULL)."""
    template = blank_to_null(body("resume_template"))
    return [
        body("first_name").alias("first_name"),
        body("last_name").alias("last_name"),
        body("headline").alias("headline"),
        body("location").alias("location"),
        as_date(body("date_of_birth")).alias("date_of_birth"),
        as_decimal(body("expected_salary"), "decimal(12,2)").alias("expected_salary"),
        as_int(body("notice_period_days")).alias("notice_period_days"),
        as_bool(body("is_actively_looking")).alias("is_actively_looking"),
        F.coalesce(template, F.lit("modern")).alias("resume_template"),
    ]


def replay_profile_updates(profiles: DataFrame, events: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Last update per user replaces the nine editable fields; users without a
    profile get one (other columns NULL)."""
    ev = events.filter(F.col("kind") == "profile_update")
    good, rejects = _split(ev, F.col("actor_id").isNotNull(), F.lit("missing_user"))
    winners = (good.groupBy("actor_id")
               .agg(F.max_by(F.struct("received_at", "body"), "seq").alias("_w"))
               .select(F.col("actor_id").alias("_uid"), F.col("_w.received_at").alias("_at"),
                       F.col("_w.body").alias("body")))
    winners = winners.select("_uid", "_at", *[c.alias("_n_" + f) for c, f in
                                              zip(profile_values(), PROFILE_FIELDS)])
    merged = profiles.join(winners, profiles["user_id"] == winners["_uid"], "full_outer")
    hit = F.col("_uid").isNotNull()
    cols = []
    for name in profiles.columns:
        if name in PROFILE_FIELDS:
            cols.append(F.when(hit, F.col("_n_" + name)).otherwise(F.col(name)).alias(name))
        elif name == "user_id":
            cols.append(F.coalesce(F.col("user_id"), F.col("_uid")).alias(name))
        elif name == "updated_at":
            cols.append(F.when(hit, F.col("_at")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return merged.select(*cols), rejects


def upsert_profiles(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply profile update requests, last write winning per user."""
    t = catalog(spark, source)
    profiles, rejects = replay_profile_updates(t.table("user_profiles"),
                                               feed(t, "profile_update"))
    written = _commit(spark, "user_profiles", out,
                      {"user_profiles": profiles, "rejects": rejects})
    return written["user_profiles"].select(
        "user_id", "first_name", "last_name", "date_of_birth", "expected_salary",
        "notice_period_days", "is_actively_looking", "resume_template", "updated_at")


# --- skills --------------------------------------------------------------------------

def replay_skill_changes(owned: DataFrame, skills: DataFrame, events: DataFrame
                         ) -> tuple[DataFrame, DataFrame]:
    """Per (user, skill) the last valid request upserts or deletes the row."""
    ev = events.filter(F.col("kind") == "skill_change").withColumn(
        "_skill", as_int(body("skill_id")))
    known = skills.select(F.col("id").alias("_known"))
    ev = ev.join(known, ev["_skill"] == known["_known"], "left")
    op = body("op")
    reason = (F.when(F.col("actor_id").isNull(), "missing_user")
              .when(F.col("_known").isNull(), "unknown_skill")
              .when(~op.isin("upsert", "delete") | op.isNull(), "bad_op"))
    good, rejects = _split(ev, reason.isNull(), reason)
    rejects = rejects.drop("_skill", "_known")
    years = F.coalesce(as_decimal(body("years_of_experience"), "decimal(4,1)"),
                       F.lit(0).cast("decimal(4,1)"))
    level = F.coalesce(blank_to_null(body("proficiency_level")), F.lit("intermediate"))
    last = (good.groupBy(F.col("actor_id").alias("_uid"), F.col("_skill").alias("_sid"))
            .agg(F.max_by(F.struct(op.alias("op"), level.alias("level"), years.alias("years"),
                                   F.col("received_at").alias("at"), F.col("seq").alias("seq")),
                          "seq").alias("_w")))
    merged = owned.join(last, (owned["user_id"] == last["_uid"])
                        & (owned["skill_id"] == last["_sid"]), "full_outer")
    hit = F.col("_uid").isNotNull()
    merged = merged.filter(~hit | (F.col("_w.op") == "upsert"))
    out = merged.select(
        F.coalesce(F.col("id"), event_uuid("candidate_skill", F.col("_w.seq"))).alias("id"),
        F.coalesce(F.col("user_id"), F.col("_uid")).alias("user_id"),
        F.coalesce(F.col("skill_id"), F.col("_sid")).alias("skill_id"),
        F.when(hit, F.col("_w.level")).otherwise(F.col("proficiency_level"))
        .alias("proficiency_level"),
        F.when(hit, F.col("_w.years")).otherwise(F.col("years_of_experience"))
        .alias("years_of_experience"),
        F.coalesce(F.col("created_at"), F.col("_w.at")).alias("created_at"))
    return out, rejects


def apply_skill_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply skill upserts and deletes per user and skill."""
    t = catalog(spark, source)
    owned, rejects = replay_skill_changes(t.table("candidate_skills"), t.table("skills"),
                                          feed(t, "skill_change"))
    written = _commit(spark, "candidate_skills", out,
                      {"candidate_skills": owned, "rejects": rejects})
    return written["candidate_skills"].select("user_id", "skill_id", "proficiency_level",
                                              "years_of_experience")


# --- applications --------------------------------------------------------------------

def replay_application_submits(apps: DataFrame, jobs: DataFrame, events: DataFrame
                               ) -> tuple[DataFrame, DataFrame]:
    """First request per (candidate, job) becomes an 'applied' application unless
    the pair already applied or the job is unknown (job status not checked)."""
    ev = events.filter(F.col("kind") == "application_submit")
    job_ids = jobs.select(F.col("id").alias("_jid")).distinct()
    ev = ev.join(job_ids, ev["target_id"] == job_ids["_jid"], "left")
    ev = attach_group_values(ev, ["actor_id", "target_id"], {"_first": F.min("seq")})
    existing = apps.select(F.col("candidate_id").alias("_c"), F.col("job_id").alias("_j")
                           ).distinct()
    ev = ev.join(existing, (ev["actor_id"] == existing["_c"]) & (ev["target_id"] == existing["_j"]),
                 "left")
    reason = (F.when(F.col("actor_id").isNull(), "missing_user")
              .when(F.col("_jid").isNull(), "unknown_job")
              .when((F.col("seq") > F.col("_first")) | F.col("_c").isNotNull(), "duplicate"))
    good, rejects = _split(ev, reason.isNull(), reason)
    new = good.select(
        event_uuid("application").alias("id"), F.col("actor_id").alias("candidate_id"),
        F.col("target_id").alias("job_id"), F.lit("applied").alias("status"),
        body("cover_letter").alias("cover_letter"),
        F.lit(None).cast("string").alias("employer_note"),
        F.col("received_at").alias("applied_at"), F.col("received_at").alias("updated_at"))
    return apps.unionByName(new), rejects.drop("_jid", "_first", "_c", "_j")


def submit_applications(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Turn application requests into new applications; repeats and unknown jobs
    are rejected."""
    t = catalog(spark, source)
    apps, rejects = replay_application_submits(t.table("job_applications"), t.table("jobs"),
                                               feed(t, "application_submit"))
    written = _commit(spark, "job_applications", out,
                      {"job_applications": apps, "rejects": rejects})
    return written["job_applications"].select("candidate_id", "job_id", "status",
                                              "cover_letter", "applied_at")


def _owned_target(events: DataFrame, target_company: DataFrame, companies: DataFrame
                  ) -> DataFrame:
    """Events with ``_owns``: the target's company (``_tc``) is the actor's company."""
    owners = owner_company_table(companies).select(F.col("owner_id").alias("_own"),
                                                   F.col("company_id").alias("_oc"))
    ev = events.join(target_company, events["target_id"] == target_company["_tid"], "left")
    ev = ev.join(owners, ev["actor_id"] == owners["_own"], "left")
    return ev.withColumn("_owns", F.coalesce(F.col("_tc") == F.col("_oc"), F.lit(False)))


def valid_status_changes(apps: DataFrame, jobs: DataFrame, companies: DataFrame,
                         events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) status-change requests: an allowed status, on an
    application to a job of the actor's own company."""
    ev = events.filter(F.col("kind") == "application_status")
    # Only targeted applications need their company: reduce the (large)
    # applications table to the event targets before joining jobs.
    targets = ev.select(F.col("target_id").alias("_tid")).distinct()
    app_company = (apps.select(F.col("id").alias("_tid"), "job_id")
                   .join(targets, "_tid", "left_semi")
                   .join(jobs.select(F.col("id").alias("job_id"), F.col("company_id").alias("_tc")),
                         "job_id", "inner").drop("job_id"))
    ev = _owned_target(ev, app_company, companies)
    status = body("status")
    reason = (F.when(~F.coalesce(status.isin(*APPLICATION_STATUSES_SET_BY_EMPLOYERS),
                                 F.lit(False)), "bad_status")
              .when(F.col("_tc").isNull(), "unknown_application")
              .when(~F.col("_owns"), "not_owner"))
    good, rejects = _split(ev, reason.isNull(), reason)
    return good, rejects.drop("_tid", "_tc", "_own", "_oc", "_owns")


def replay_application_status(apps: DataFrame, jobs: DataFrame, companies: DataFrame,
                              events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employers' status changes to applications of their own company's jobs; the
    last valid change per application sets status, note and updated_at."""
    good, rejects = valid_status_changes(apps, jobs, companies, events)
    status = body("status")
    last = good.groupBy(F.col("target_id").alias("_aid")).agg(F.max_by(
        F.struct(status.alias("status"), body("employer_note").alias("note"),
                 F.col("received_at").alias("at")), "seq").alias("_w"))
    merged = apps.join(last, apps["id"] == last["_aid"], "left")
    hit = F.col("_aid").isNotNull()
    out = merged.select(*[
        F.when(hit, F.col("_w.status")).otherwise(F.col(c)).alias(c) if c == "status" else
        F.when(hit, F.col("_w.note")).otherwise(F.col(c)).alias(c) if c == "employer_note" else
        F.when(hit, F.col("_w.at")).otherwise(F.col(c)).alias(c) if c == "updated_at" else
        F.col(c) for c in apps.columns])
    return out, rejects


def application_status_history(spark: SparkSession, source) -> DataFrame:
    """Every accepted status change of each application in arrival order, with
    the status it replaced, who made it and when, for hiring audits."""
    t = catalog(spark, source)
    apps = t.table("job_applications")
    good, _ = valid_status_changes(apps, t.table("jobs"), t.table("companies"),
                                   feed(t, "application_status"))
    steps = number_rows(good.select(F.col("target_id").alias("application_id"), "seq",
                                    "actor_id", body("status").alias("to_status"),
                                    body("employer_note").alias("employer_note"),
                                    F.col("received_at").alias("changed_at")),
                        [F.col("seq").asc()], ["application_id"])
    previous = steps.select(F.col("application_id").alias("_a"),
                            (F.col("position") + 1).alias("_p"),
                            F.col("to_status").alias("_prev"))
    stored = apps.select(F.col("id").alias("_sa"), F.col("status").alias("_stored"))
    rows = (steps.join(previous, (F.col("application_id") == F.col("_a"))
                       & (F.col("position") == F.col("_p")), "left")
            .join(stored, F.col("application_id") == F.col("_sa"), "left"))
    from_status = F.when(F.col("position") == 1, F.col("_stored")).otherwise(F.col("_prev"))
    return rows.select("application_id", "position", from_status.alias("from_status"),
                       "to_status", "employer_note", "actor_id", "changed_at")


def set_application_status(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply employers' status changes to applications of their own jobs."""
    t = catalog(spark, source)
    apps, rejects = replay_application_status(
        t.table("job_applications"), t.table("jobs"), t.table("companies"),
        feed(t, "application_status"))
    written = _commit(spark, "job_applications", out,
                      {"job_applications": apps, "rejects": rejects})
    return written["job_applications"].select("id", "status", "employer_note", "updated_at")


# --- reviews -------------------------------------------------------------------------

REVIEW_SUB_RATINGS = ["work_culture", "salary_benefits", "career_growth", "management",
                      "work_life_balance", "interview_experience"]


def _rating_ok(key: str) -> Column:
    v = as_int(body(key))
    return F.coalesce(v.between(1, 5), F.lit(False))


def replay_review_submits(reviews: DataFrame, companies: DataFrame, events: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """One review per (company, user); the last valid submission sets the ratings
    and text and resets status to 'pending', keeping id, created_at and any
    employer response."""
    ev = events.filter(F.col("kind") == "review_submit")
    known = companies.select(F.col("id").alias("_cid")).distinct()
    ev = ev.join(known, ev["target_id"] == known["_cid"], "left")
    bad_sub = F.lit(False)
    for key in REVIEW_SUB_RATINGS:
        bad_sub = bad_sub | (body(key).isNotNull() & ~_rating_ok(key))
    reason = (F.when(F.col("actor_id").isNull(), "missing_user")
              .when(F.col("_cid").isNull(), "unknown_company")
              .when(F.coalesce(F.trim(body("review_text")), F.lit("")) == "", "missing_text")
              .when(~_rating_ok("overall_rating"), "bad_rating")
              .when(bad_sub, "bad_sub_rating"))
    good, rejects = _split(ev, reason.isNull(), reason)
    ratings = [as_int(body(k)).alias(k) for k in ["overall_rating", *REVIEW_SUB_RATINGS]]
    last = good.groupBy(F.col("target_id").alias("_c"), F.col("actor_id").alias("_u")).agg(
        F.max_by(F.struct(*ratings, body("review_text").alias("review_text"),
                          F.col("received_at").alias("at")), "seq").alias("_w"),
        F.min_by(F.struct("seq", F.col("received_at").alias("at")), "seq").alias("_f"))
    merged = reviews.join(last, (reviews["company_id"] == last["_c"])
                          & (reviews["user_id"] == last["_u"]), "full_outer")
    hit = F.col("_c").isNotNull()
    replaced = {"overall_rating", *REVIEW_SUB_RATINGS, "review_text"}
    cols = []
    for c in reviews.columns:
        if c in replaced:
            cols.append(F.when(hit, F.col("_w." + c)).otherwise(F.col(c)).alias(c))
        elif c == "status":
            cols.append(F.when(hit, F.lit("pending")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("_w.at")).otherwise(F.col(c)).alias(c))
        elif c == "id":
            cols.append(F.coalesce(F.col(c), event_uuid("review", F.col("_f.seq"))).alias(c))
        elif c == "company_id":
            cols.append(F.coalesce(F.col(c), F.col("_c")).alias(c))
        elif c == "user_id":
            cols.append(F.coalesce(F.col(c), F.col("_u")).alias(c))
        elif c == "created_at":
            cols.append(F.coalesce(F.col(c), F.col("_f.at")).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols), rejects.drop("_cid")


def upsert_reviews(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply review submissions, one review per company and user."""
    t = catalog(spark, source)
    reviews, rejects = replay_review_submits(t.table("company_reviews"), t.table("companies"),
                                             feed(t, "review_submit"))
    written = _commit(spark, "company_reviews", out,
                      {"company_reviews": reviews, "rejects": rejects})
    return written["company_reviews"].select("company_id", "user_id", "overall_rating",
                                             "work_culture", "review_text", "status",
                                             "employer_response")


def replay_moderation(reviews: DataFrame, users: DataFrame, events: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """Moderators' last decision per review: a new status (any text) or deletion."""
    ev = events.filter(F.col("kind") == "review_moderate")
    roles = users.select(F.col("id").alias("_uid"), F.col("role").alias("_role"))
    ev = ev.join(roles, ev["actor_id"] == roles["_uid"], "left")
    action = body("action")
    reason = (F.when(~F.coalesce(F.col("_role").isin(*AREA_ROLES["moderation"]), F.lit(False)),
                     "not_moderator")
              .when(~F.coalesce(action.isin("status", "delete"), F.lit(False)), "bad_action"))
    good, rejects = _split(ev, reason.isNull(), reason)
    last = good.groupBy(F.col("target_id").alias("_rid")).agg(F.max_by(
        F.struct(action.alias("action"), body("status").alias("status"),
                 F.col("received_at").alias("at")), "seq").alias("_w"))
    merged = reviews.join(last, reviews["id"] == last["_rid"], "left")
    hit = F.col("_rid").isNotNull()
    merged = merged.filter(~hit | (F.col("_w.action") != "delete"))
    out = merged.select(*[
        F.when(hit, F.col("_w.status")).otherwise(F.col(c)).alias(c) if c == "status" else
        F.col(c) for c in reviews.columns])
    return out, rejects.drop("_uid", "_role")


def moderate_reviews(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply moderators' status changes and deletions to reviews."""
    t = catalog(spark, source)
    reviews, rejects = replay_moderation(t.table("company_reviews"), t.table("users"),
                                         feed(t, "review_moderate"))
    written = _commit(spark, "company_reviews", out,
                      {"company_reviews": reviews, "rejects": rejects})
    return written["company_reviews"].select("id", "status")


def replay_review_responses(reviews: DataFrame, companies: DataFrame, events: DataFrame
                            ) -> tuple[DataFrame, DataFrame]:
    """Employers' last response per review of their own company; status untouched."""
    ev = events.filter(F.col("kind") == "review_respond")
    review_company = reviews.select(F.col("id").alias("_tid"), F.col("company_id").alias("_tc"))
    ev = _owned_target(ev, review_company, companies)
    reason = F.when(F.col("_tc").isNull(), "unknown_review").when(~F.col("_owns"), "not_owner")
    good, rejects = _split(ev, reason.isNull(), reason)
    last = good.groupBy(F.col("target_id").alias("_rid")).agg(F.max_by(
        F.struct(body("employer_response").alias("text"), F.col("received_at").alias("at")),
        "seq").alias("_w"))
    merged = reviews.join(last, reviews["id"] == last["_rid"], "left")
    hit = F.col("_rid").isNotNull()
    out = merged.select(*[
        F.when(hit, F.col("_w.text")).otherwise(F.col(c)).alias(c) if c == "employer_response"
        else F.when(hit, F.col("_w.at")).otherwise(F.col(c)).alias(c)
        if c == "employer_responded_at" else F.col(c) for c in reviews.columns])
    return out, rejects.drop("_tid", "_tc", "_own", "_oc", "_owns")


def respond_to_reviews(spark: SparkSession, source) -> DataFrame:
    """Record employers' public responses on reviews of their own company."""
    t = catalog(spark, source)
    reviews, _ = replay_review_responses(t.table("company_reviews"), t.table("companies"),
                                         feed(t, "review_respond"))
    return reviews.select("id", "employer_response", "employer_responded_at", "status")


# --- companies and jobs ----------------------------------------------------------------

def company_fields() -> list[Column]:
    """name, city, state, country, location from a company request body: a blank
    location is built from the non-blank city, state and country; only then a
    blank country defaults to 'India'."""
    city, state, country = body("city"), body("state"), body("country")
    derived = F.nullif(F.concat_ws(", ", blank_to_null(city), blank_to_null(state),
                                   blank_to_null(country)), F.lit(""))
    location = F.when(blank_to_null(body("location")).isNull(), derived).otherwise(
        body("location"))
    return [body("name").alias("name"), city.alias("city"), state.alias("state"),
            F.coalesce(blank_to_null(country), F.lit("India")).alias("country"),
            location.alias("location")]


def replay_company_changes(companies: DataFrame, events: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Per actor, the last request sets their company's fields; an actor owning
    no company gets a new active, unverified one."""
    ev = events.filter(F.col("kind") == "company_update")
    good, rejects = _split(ev, F.col("actor_id").isNotNull(), F.lit("missing_user"))
    last = good.groupBy(F.col("actor_id").alias("_owner")).agg(
        F.max_by(F.struct(*company_fields(), F.col("received_at").alias("at")), "seq")
        .alias("_w"), F.min_by(F.struct(F.col("seq"), F.col("received_at")), "seq").alias("_f"))
    owners = owner_company_table(companies).select(F.col("owner_id").alias("_o"),
                                                   F.col("company_id").alias("_target"))
    last = last.join(owners, last["_owner"] == owners["_o"], "left")
    updates = last.filter(F.col("_target").isNotNull())
    creates = last.filter(F.col("_target").isNull())
    fields = ["name", "city", "state", "country", "location"]
    merged = companies.join(updates.select("_target", "_w"),
                            companies["id"] == updates["_target"], "left")
    hit = F.col("_target").isNotNull()
    updated = merged.select(*[
        F.when(hit, F.col("_w." + c)).otherwise(F.col(c)).alias(c) if c in fields else
        F.when(hit, F.col("_w.at")).otherwise(F.col(c)).alias(c) if c == "updated_at" else
        F.col(c) for c in companies.columns])
    new_values = {
        "id": event_uuid("company", F.col("_f.seq")), "owner_id": F.col("_owner"),
        "is_active": F.lit(True), "is_verified": F.lit(False),
        "created_at": F.col("_f.received_at"), "updated_at": F.col("_w.at"),
        **{c: F.col("_w." + c) for c in fields}}
    types = dict(companies.dtypes)
    new = creates.select(*[new_values.get(c, F.lit(None)).cast(types[c]).alias(c)
                           for c in companies.columns])
    return updated.unionByName(new), rejects


def apply_company_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Create or update employers' companies, one company per owner."""
    t = catalog(spark, source)
    companies, rejects = replay_company_changes(t.table("companies"), feed(t, "company_update"))
    written = _commit(spark, "companies", out, {"companies": companies, "rejects": rejects})
    return written["companies"].select("owner_id", "name", "city", "state", "country",
                                       "location")


def replay_job_posts(jobs: DataFrame, companies: DataFrame, events: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """New active jobs for posters with a company: (jobs with the new rows, their
    distinct job_skills rows, rejects, one summary row per posted job)."""
    ev = events.filter(F.col("kind") == "job_post")
    owners = owner_company_table(companies).select(F.col("owner_id").alias("_o"),
                                                   F.col("company_id").alias("_company"))
    ev = ev.join(owners, ev["actor_id"] == owners["_o"], "left")
    good, rejects = _split(ev, F.col("_company").isNotNull(), F.lit("no_company"))
    openings = as_int(body("openings"))
    tokens = F.transform(F.split(F.coalesce(body("skill_ids"), F.lit("")), ","),
                         lambda s: as_int(s))
    skill_ids = F.array_distinct(F.filter(tokens, lambda x: x.isNotNull()))
    new = good.select(
        "seq", event_uuid("job").alias("id"), F.col("_company").alias("company_id"),
        body("title").alias("title"),
        as_decimal(body("salary_min"), "decimal(12,2)").alias("salary_min"),
        F.when(F.coalesce(openings, F.lit(0)) <= 0, F.lit(1)).otherwise(openings)
        .alias("openings"),
        F.lit("active").alias("status"), F.lit(0).alias("views"),
        F.lit("INR").alias("salary_currency"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), skill_ids.alias("_skills"))
    job_skills = new.select(F.col("id").alias("job_id"),
                            F.explode("_skills").alias("skill_id")).select(
        F.md5(F.concat_ws(":", "job_id", F.col("skill_id").cast("string"))).alias("id"),
        "job_id", "skill_id")
    types = dict(jobs.dtypes)
    as_jobs = new.select(*[(F.col(c) if c in new.columns else F.lit(None)).cast(types[c]).alias(c)
                           for c in jobs.columns])
    posted = new.withColumn("skills", F.size("_skills")).drop("_skills")
    return jobs.unionByName(as_jobs), job_skills, rejects.drop("_o", "_company"), posted


def post_jobs(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Insert jobs posted by employers with a company and expand their skill lists."""
    t = catalog(spark, source)
    jobs, job_skills, rejects, posted = replay_job_posts(t.table("jobs"), t.table("companies"),
                                                         feed(t, "job_post"))
    written = _commit(spark, "jobs", out, {"jobs": jobs, "job_skills": job_skills,
                                           "rejects": rejects, "posted": posted})
    return written["posted"].select("seq", "company_id", "title", "status", "views",
                                    "salary_currency", "openings", "skills")


def replay_job_updates(jobs: DataFrame, companies: DataFrame, events: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Owners' edits and closures: the last update sets title, salary_min and
    openings; the last close sets status 'closed'."""
    ev = events.filter(F.col("kind") == "job_update")
    job_company = jobs.select(F.col("id").alias("_tid"), F.col("company_id").alias("_tc"))
    ev = _owned_target(ev, job_company, companies)
    op = body("op")
    reason = (F.when(F.col("_tc").isNull(), "unknown_job").when(~F.col("_owns"), "not_owner")
              .when(~F.coalesce(op.isin("update", "close"), F.lit(False)), "bad_op"))
    good, rejects = _split(ev, reason.isNull(), reason)
    is_update = op == "update"
    last = good.groupBy(F.col("target_id").alias("_jid")).agg(
        F.max_by(F.when(is_update, F.struct(
            body("title").alias("title"),
            as_decimal(body("salary_min"), "decimal(12,2)").alias("salary_min"),
            as_int(body("openings")).alias("openings"))), F.when(is_update, F.col("seq")))
        .alias("_u"),
        F.max(F.when(is_update, F.col("seq"))).alias("_useq"),
        F.max(F.when(op == "close", F.col("seq"))).alias("_cseq"),
        F.max_by("received_at", "seq").alias("_at"))
    merged = jobs.join(last, jobs["id"] == last["_jid"], "left")
    upd = F.col("_useq").isNotNull()
    cols = []
    for c in jobs.columns:
        if c in ("title", "salary_min", "openings"):
            cols.append(F.when(upd, F.col("_u." + c)).otherwise(F.col(c)).alias(c))
        elif c == "status":
            cols.append(F.when(F.col("_cseq").isNotNull(), F.lit("closed"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols), rejects.drop("_tid", "_tc", "_own", "_oc", "_owns")


def update_jobs(spark: SparkSession, source) -> DataFrame:
    """Apply owners' edits and closures to their own jobs."""
    t = catalog(spark, source)
    jobs, _ = replay_job_updates(t.table("jobs"), t.table("companies"), feed(t, "job_update"))
    return jobs.select("id", "title", "salary_min", "openings", "status")


# --- role scoping ------------------------------------------------------------------------

def area_of_kind() -> Column:
    expr = None
    for area, kinds in AREA_KINDS.items():
        cond = F.col("kind").isin(*kinds)
        expr = F.when(cond, F.lit(area)) if expr is None else expr.when(cond, F.lit(area))
    return expr


def role_allowed(area: Column, role: Column) -> Column:
    expr = F.lit(False)
    for name, roles in AREA_ROLES.items():
        expr = F.when(area == name, role.isin(*roles)).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def scope_to_roles(spark: SparkSession, source) -> DataFrame:
    """Keep change requests whose actor's role is allowed in the request's area."""
    t = catalog(spark, source)
    kinds = [k for ks in AREA_KINDS.values() for k in ks]
    ev = feed(t, *kinds)
    roles = t.table("users").select(F.col("id").alias("_uid"), F.col("role").alias("actor_role"))
    ev = ev.join(roles, ev["actor_id"] == roles["_uid"], "left")
    return ev.select("seq", "kind", "actor_role",
                     role_allowed(area_of_kind(), F.col("actor_role")).alias("allowed"))


SCOPE_TO_ROLES_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, kind, actor_id FROM api_events WHERE kind IN
  ('job_save', 'job_unsave', 'application_submit', 'review_submit', 'profile_update',
   'skill_change', 'application_status', 'job_post', 'job_update', 'company_update',
   'review_respond', 'review_moderate'))
SELECT e.seq, e.kind, u.role AS actor_role,
  COALESCE(CASE
    WHEN e.kind IN ('job_save', 'job_unsave', 'application_submit', 'review_submit',
                    'profile_update', 'skill_change') THEN u.role = 'candidate'
    WHEN e.kind = 'review_moderate' THEN u.role IN ('admin', 'super_admin')
    ELSE u.role IN ('employer', 'recruiter', 'admin', 'super_admin') END, false) AS allowed
FROM e LEFT JOIN users u ON u.id = e.actor_id
"""
