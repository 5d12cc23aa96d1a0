"""Accounts and identity as table jobs over the event log.

Signup screening, provider-login resolution and token status are windows
and aggregates.  One-time-code attempts depend on which codes earlier
attempts consumed (a stack per (email, type)); only the events that can
change that stack are replayed in Python, per key, with ``applyInPandas``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.ordering import attach_group_values, before_each
from hirelake.functions.values import as_timestamp, body
from hirelake.operators.changes import event_uuid
from hirelake.plans.outputs import materialize, write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed, with_reason

SIGNUP_ROLES = ["candidate", "employer", "recruiter"]
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
STRONG_PASSWORD = r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"


def normalise_email(c):
    return F.lower(F.trim(c))


# --- signups -------------------------------------------------------------------------------

def screen(users: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per signup with its reasons, new users)."""
    ev = events.filter(F.col("kind") == "signup")
    email = normalise_email(body("email"))
    role, password = body("role"), body("password")
    bad_email = ~F.coalesce(email.rlike(EMAIL_SHAPE), F.lit(False))
    bad_role = role.isNotNull() & ~role.isin(*SIGNUP_ROLES)
    weak = password.isNotNull() & ((F.length(password) < 8) | ~password.rlike(STRONG_PASSWORD))
    taken_by_users = users.select(normalise_email(F.col("email")).alias("_taken")).distinct()
    ev = ev.select("seq", "received_at", email.alias("email"),
                   F.coalesce(role, F.lit("candidate")).alias("role"),
                   bad_email.alias("_bad_email"), F.coalesce(bad_role, F.lit(False)).alias("_bad_role"),
                   F.coalesce(weak, F.lit(False)).alias("_weak"))
    ev = ev.join(taken_by_users, ev["email"] == taken_by_users["_taken"], "left")
    in_users = F.col("_taken").isNotNull()
    clean = ~F.col("_bad_email") & ~F.col("_bad_role") & ~F.col("_weak") & ~in_users
    ev = attach_group_values(ev, ["email"], {"_first": F.min(F.when(clean, F.col("seq")))})
    taken = in_users | (F.col("_first").isNotNull() & (F.col("seq") > F.col("_first")))
    reasons = F.array_compact(F.array(
        F.when(F.col("_bad_email"), F.lit("bad_email")), F.when(F.col("_bad_role"), F.lit("bad_role")),
        F.when(F.col("_weak"), F.lit("weak_password")), F.when(taken, F.lit("taken"))))
    screened = ev.select("seq", "email", "role", (F.size(reasons) == 0).alias("accepted"),
                         reasons.alias("reasons"), "received_at")
    new_users = screened.filter("accepted").select(
        event_uuid("user").alias("id"), "email", F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("string").alias("password_hash"), "role", F.lit("active").alias("status"),
        F.lit(False).alias("email_verified"), F.lit(False).alias("phone_verified"),
        F.lit(None).cast("string").alias("preferred_language"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return screened.drop("received_at"), new_users


def screen_signups(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Split signup requests into new users and rejects listing every reason."""
    t = catalog(spark, source)
    screened, new_users = screen(t.table("users"), feed(t, "signup"))
    written = write_tables(spark, new_output_dir(spark, "signups", out), {
        "screened": screened, "new_users": new_users,
        "rejects": screened.filter(~F.col("accepted"))})
    return written["screened"]


SCREEN_SIGNUPS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM api_events WHERE kind = 'signup'),
x AS (
  SELECT seq, lower(trim(body['email'])) email, COALESCE(body['role'], 'candidate') role,
         NOT COALESCE(regexp_matches(lower(trim(body['email'])), '^[^@\s]+@[^@\s]+\.[^@\s]+$'),
                      false) bad_email,
         COALESCE(body['role'] IS NOT NULL AND body['role'] NOT IN ('candidate', 'employer',
                  'recruiter'), false) bad_role,
         COALESCE(body['password'] IS NOT NULL AND (length(body['password']) < 8
                  OR NOT regexp_matches(body['password'], '[a-z]')
                  OR NOT regexp_matches(body['password'], '[A-Z]')
                  OR NOT regexp_matches(body['password'], '[0-9]')), false) weak
  FROM e),
y AS (SELECT x.*, lower(trim(u.email)) IS NOT NULL AS in_users FROM x
      LEFT JOIN (SELECT DISTINCT lower(trim(email)) email FROM users) u ON u.email = x.email),
z AS (SELECT y.*, MIN(CASE WHEN NOT bad_email AND NOT bad_role AND NOT weak AND NOT in_users
                      THEN seq END) OVER (PARTITION BY email) first_clean FROM y)
SELECT seq, email, role, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT seq, email, role,
         list_filter([CASE WHEN bad_email THEN 'bad_email' END,
          CASE WHEN bad_role THEN 'bad_role' END, CASE WHEN weak THEN 'weak_password' END,
          CASE WHEN in_users OR (first_clean IS NOT NULL AND seq > first_clean) THEN 'taken' END],
          lambda r: r IS NOT NULL) AS reasons
  FROM z)
"""


# --- provider logins -----------------------------------------------------------------------

def resolve(users: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per accepted login with its outcome, rejects).

    A login whose (provider, provider_id) an earlier accepted login linked is
    'known'; otherwise it links by exact email to an existing user or to a user
    an earlier login created ('linked'), else it creates the user ('created')."""
    ev = events.filter(F.col("kind") == "oauth_login")
    email = body("email")
    ok = F.coalesce(F.trim(email) != "", F.lit(False))
    rejects = with_reason(ev.filter(~ok), "missing_email")
    ev = ev.filter(ok).select("seq", "received_at", body("provider").alias("provider"),
                              body("provider_id").alias("provider_id"), email.alias("email"),
                              body("name").alias("name"), body("role").alias("_role"))
    ev = attach_group_values(ev, ["provider", "provider_id"], {"_key_first": F.min("seq")})
    ev = ev.withColumn("_known", F.col("seq") > F.col("_key_first"))
    existing = users.select(F.col("email").alias("_ue")).distinct()
    ev = ev.join(existing, ev["email"] == existing["_ue"], "left")
    fresh = ~F.col("_known")
    ev = attach_group_values(ev, ["email"], {"_first_fresh": F.min(F.when(fresh, F.col("seq")))})
    outcome = (F.when(F.col("_known"), "known")
               .when(F.col("_ue").isNotNull() | (F.col("seq") > F.col("_first_fresh")), "linked")
               .otherwise("created"))
    name = F.coalesce(F.col("name"), F.lit(""))
    parts = F.split(name, " ", 2)
    created = outcome == "created"
    resolved = ev.select(
        "seq", outcome.alias("outcome"), "email",
        F.when(created, parts[0]).alias("first_name"),
        F.when(created, F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))).alias("last_name"),
        F.when(created, F.when(F.col("_role").isin(*SIGNUP_ROLES), F.col("_role"))
               .otherwise("candidate")).alias("role"),
        "provider", "provider_id", "received_at")
    return resolved, rejects


def link_accounts(users: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new users, provider links with the user each belongs to, existing users whose
    email a login verified for the first time).  Should several users share an email,
    the link belongs to the smallest id."""
    new_users = resolved.filter(F.col("outcome") == "created").select(
        event_uuid("user").alias("id"), "email", "role", F.lit("active").alias("status"),
        F.lit(True).alias("email_verified"), F.col("received_at").alias("created_at"))
    owners = (users.select("email", "id").unionByName(new_users.select("email", "id"))
              .groupBy("email").agg(F.min("id").alias("user_id")))
    links = (resolved.filter(F.col("outcome") != "known")
             .select(event_uuid("oauth").alias("id"), "provider", "provider_id", "email", "outcome")
             .join(owners, "email", "left")
             .select("id", "user_id", "provider", "provider_id", "email", "outcome"))
    linked = links.filter(F.col("outcome") == "linked").select(F.col("user_id").alias("_linked"))
    verified = (users.filter(~F.coalesce("email_verified", F.lit(False)))
                .join(linked, F.col("id") == F.col("_linked"), "left_semi")
                .withColumn("email_verified", F.lit(True)))
    return new_users, links, verified


def resolve_identities(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Link provider logins to accounts: known link, same email, else a new user."""
    t = catalog(spark, source)
    users = t.table("users")
    resolved, rejects = resolve(users, feed(t, "oauth_login"))
    created = resolved.filter(F.col("outcome") == "created")
    new_users, links, verified = link_accounts(users, resolved)
    profiles = created.select(event_uuid("profile").alias("id"),
                              event_uuid("user").alias("user_id"), "first_name", "last_name",
                              F.col("received_at").alias("created_at"))
    written = write_tables(spark, new_output_dir(spark, "identities", out), {
        "resolved": resolved, "new_users": new_users, "profile_stubs": profiles,
        "oauth_accounts": links, "verified_users": verified, "rejects": rejects})
    return written["resolved"].select("seq", "outcome", "email", "first_name", "last_name")


# --- one-time codes ------------------------------------------------------------------------

REPLAY_OUT = ("seq long, email string, type string, outcome string, used_code_seq long, "
              "is_attempt boolean, has_code boolean, top_expires timestamp")
CODE_SHAPE = r"^[0-9]{6}$"


def audit_codes(events: DataFrame) -> DataFrame:
    """One outcome per code attempt: (seq, email, type, outcome, used_code_seq).

    Only two kinds of events change the stack of unused codes of an (email,
    type): issues, and attempts whose code equals a code issued to it earlier
    (only those can consume one).  Those alone are replayed in order per key;
    every other attempt (a brute-force guess, say) cannot change the stack, so
    its outcome comes from an as-of lookup of the replayed stack top, and a key
    flooded with guesses neither goes through Python nor stays in one task.  The
    replay is defined inside this function so it ships to Python workers by
    value."""

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        """Replay one (email, type) in seq order against a stack of unused codes;
        emit each attempt's outcome and the stack top after every event."""
        rows = rows.sort_values("seq", kind="stable")
        unused: list[tuple[int, str, object]] = []   # (issue seq, code, expires_at), newest last
        out = []
        for row in rows.itertuples(index=False):
            if row.kind == "otp_issued":
                if row.type == "password_reset":
                    unused.clear()
                unused.append((row.seq, row.code, row.expires_at))
            else:
                used = None
                if not unused:
                    outcome = "not_found"
                else:
                    issue_seq, code, expires_at = unused[-1]
                    if expires_at is None or pd.isna(expires_at) or row.received_at > expires_at:
                        outcome = "expired"
                    elif row.otp != code:
                        outcome = "invalid"
                    else:
                        outcome = "ok"
                        used = issue_seq
                        unused.pop()
                out.append((row.seq, row.email, row.type, outcome, used, True, None, None))
            top = unused[-1] if unused else None
            out.append((row.seq, row.email, row.type, None, None, False, top is not None,
                        top[2] if top else None))
        return pd.DataFrame(out, columns=["seq", "email", "type", "outcome", "used_code_seq",
                                          "is_attempt", "has_code", "top_expires"])

    cols = ["seq", "kind", "received_at", "email", "type", "code", "otp", "expires_at"]
    # Both branches below read the typed events and the replay result; each is
    # computed once.
    ev = materialize(events.filter(F.col("kind").isin("otp_issued", "otp_attempt")).select(
        "seq", "kind", "received_at", body("email").alias("email"), body("type").alias("type"),
        body("code").alias("code"), body("otp").alias("otp"),
        as_timestamp(body("expires_at")).alias("expires_at")), "code_events")
    issues = ev.filter(F.col("kind") == "otp_issued")
    attempts = ev.filter(F.col("kind") == "otp_attempt")
    formed = F.coalesce(F.col("otp").rlike(CODE_SHAPE), F.lit(False))
    malformed = attempts.filter(~formed).select(
        "seq", "email", "type", F.lit("malformed").alias("outcome"),
        F.lit(None).cast("long").alias("used_code_seq"))
    attempts = attempts.filter(formed)
    issued = issues.select(F.col("email").alias("_e"), F.col("type").alias("_t"),
                           F.col("code").alias("_c"), F.col("seq").alias("_iseq"))
    can_consume = attempts.join(
        issued, attempts["email"].eqNullSafe(issued["_e"]) & attempts["type"].eqNullSafe(issued["_t"])
        & (attempts["otp"] == issued["_c"]) & (issued["_iseq"] < attempts["seq"]), "left_semi")
    replayed = materialize(issues.select(*cols).unionByName(can_consume.select(*cols))
                           .groupBy("email", "type").applyInPandas(replay, REPLAY_OUT),
                           "code_replay")
    decided = replayed.filter("is_attempt").select("seq", "email", "type", "outcome",
                                                   "used_code_seq")
    timeline = replayed.filter(~F.col("is_attempt")).select(
        "seq", "email", "type", "has_code", "top_expires",
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(False).alias("_attempt"))
    guesses = attempts.join(can_consume.select("seq"), "seq", "left_anti").select(
        "seq", "email", "type", F.lit(None).cast("boolean").alias("has_code"),
        F.lit(None).cast("timestamp").alias("top_expires"), "received_at",
        F.lit(True).alias("_attempt"))
    # An address flooded with guesses is cut over many tasks.
    top = F.when(~F.col("_attempt"), F.struct("has_code", "top_expires"))
    looked = before_each(timeline.unionByName(guesses), ["email", "type"], "seq", latest={"_top": top}).filter("_attempt")
    outcome = (F.when(~F.coalesce(F.col("_top.has_code"), F.lit(False)), "not_found")
               .when(F.col("_top.top_expires").isNull()
                     | (F.col("received_at") > F.col("_top.top_expires")), "expired")
               .otherwise("invalid"))
    judged = looked.select("seq", "email", "type", outcome.alias("outcome"),
                           F.lit(None).cast("long").alias("used_code_seq"))
    return malformed.unionByName(decided).unionByName(judged)


def audit_otp_attempts(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Judge every code attempt against the newest unused code of its user and type."""
    t = catalog(spark, source)
    audited = materialize(audit_codes(feed(t, "otp_issued", "otp_attempt")), "code_attempts")
    users = t.table("users")
    verified = audited.filter((F.col("outcome") == "ok") & (F.col("type") == "email_verification"))
    newly_verified = users.filter(~F.coalesce("email_verified", F.lit(False))).join(verified.select(F.col("email").alias("_e")).distinct(),
                                users["email"] == F.col("_e"), "left_semi")
    written = write_tables(spark, new_output_dir(spark, "codes", out), {
        "attempts": audited,
        "used_codes": audited.filter(F.col("used_code_seq").isNotNull()).select(
            F.col("used_code_seq").alias("seq"), "email", "type"),
        "verified_users": newly_verified.withColumn("email_verified", F.lit(True))})
    return written["attempts"].select("seq", "email", "type", "outcome")


# --- refresh tokens ------------------------------------------------------------------------

def token_states(events: DataFrame, users: DataFrame, as_of) -> DataFrame:
    issued = events.filter(F.col("kind") == "token_issued").select(
        "seq", "actor_id", body("token_hash").alias("token_hash"),
        as_timestamp(body("expires_at")).alias("expires_at"))
    latest = issued.filter(F.col("token_hash").isNotNull()).groupBy("token_hash").agg(
        F.max_by(F.struct("seq", F.col("actor_id").alias("user_id"), "expires_at"), "seq")
        .alias("_i")).select("token_hash", "_i.*")
    revoked = events.filter((F.col("kind") == "token_revoked")
                            & (F.col("received_at") <= as_of))
    by_hash = revoked.groupBy(body("token_hash").alias("_h")).agg(F.max("seq").alias("_hseq"))
    resets = (revoked.filter(body("kind") == "password_reset")
              .groupBy(F.col("actor_id").alias("_ru")).agg(F.max("seq").alias("_rseq")))
    active = users.filter(F.col("status") == "active").select(F.col("id").alias("_au")).distinct()
    rows = (latest.join(by_hash, latest["token_hash"] == by_hash["_h"], "left")
            .join(resets, latest["user_id"] == resets["_ru"], "left")
            .join(active, latest["user_id"] == active["_au"], "left"))
    usable = (F.col("_au").isNotNull() & F.coalesce(F.col("expires_at") > as_of, F.lit(False))
              & ~F.coalesce(F.col("_hseq") > F.col("seq"), F.lit(False))
              & ~F.coalesce(F.col("_rseq") > F.col("seq"), F.lit(False)))
    return rows.select("token_hash", "user_id", "expires_at", usable.alias("usable"))


def token_status(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Which issued refresh tokens are usable at ``as_of`` (default: the log's
    last arrival)."""
    t = catalog(spark, source)
    events = feed(t, "token_issued", "token_revoked")
    if as_of is None:
        instant = F.lit(t.table("api_events").agg(F.max("received_at")).first()[0])
    else:
        instant = F.lit(as_of).cast("timestamp")
    return token_states(events, t.table("users"), instant)
