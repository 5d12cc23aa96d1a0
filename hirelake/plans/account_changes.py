"""Replay signups, provider logins and email verifications onto the accounts.

Each kind is first judged on its own, as if the others had not happened.  Only the first new account
of an address can then change a verdict: a signup is refused if a login made an account
with its address before, and a login links the account of an earlier signup instead of making one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.accounts import audit_codes, link_accounts, normalise_email, resolve, screen
from hirelake.operators.changes import event_uuid
from hirelake.plans.outputs import materialize, write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import distinct_events

ACCOUNT_KINDS = ["signup", "oauth_login", "otp_issued", "otp_attempt"]


def replay_accounts(users: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """Tables after all events in arrival order: ``users`` (with ``born``, the seq that made the
    account, NULL for those that were there), ``oauth_accounts``, ``profile_stubs`` and ``rejects``."""
    screened, signed_up = screen(users, events)
    resolved, bad_logins = resolve(users, events)
    screened, resolved = materialize(screened, "signups"), materialize(resolved, "logins")

    made = resolved.filter("outcome = 'created'").groupBy(normalise_email(F.col("email")).alias("_made")).agg(
        F.min("seq").alias("_made_seq"))
    late = F.coalesce(F.col("_made_seq") < F.col("seq"), F.lit(False))
    signups = materialize(screened.join(made, F.col("email") == F.col("_made"), "left").select(
        "seq", "email", (F.col("accepted") & ~late).alias("accepted"),
        F.when(late, F.array_union("reasons", F.array(F.lit("taken")))).otherwise(F.col("reasons")).alias("reasons")), "signups")
    accepted = signups.filter("accepted").select(F.col("email").alias("_signed"), F.col("seq").alias("_signed_seq"))
    signed_up = signed_up.join(accepted, F.col("email") == F.col("_signed")).drop("_signed").withColumnRenamed("_signed_seq", "born")

    found = F.coalesce((F.col("outcome") == "created") & (F.col("_signed_seq") < F.col("seq")), F.lit(False))
    logins = materialize(resolved.join(accepted, F.col("email") == F.col("_signed"), "left").withColumn(
        "outcome", F.when(found, "linked").otherwise(F.col("outcome"))).drop("_signed", "_signed_seq"), "logins")
    created = logins.filter("outcome = 'created'")
    there = users.withColumn("born", F.lit(None).cast("long")).unionByName(signed_up)
    _, links, _ = link_accounts(there, logins)
    by_login = created.select(
        event_uuid("user").alias("id"), "email", "role", F.lit("active").alias("status"), F.lit(True).alias("email_verified"),
        F.lit(False).alias("phone_verified"), F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.col("seq").alias("born"))
    accounts = there.unionByName(by_login, allowMissingColumns=True)

    # An address is proven by a login that links its account, or by the code sent to it.
    proofs = logins.filter("outcome = 'linked'").select("email", "seq").unionByName(
        audit_codes(events).filter("outcome = 'ok' and type = 'email_verification'").select("email", "seq"))
    proven = proofs.groupBy(F.col("email").alias("_e")).agg(F.max("seq").alias("_proven"))
    # Should several accounts share an address, the one with the smallest id is meant.
    meant = accounts.groupBy(F.col("email").alias("_e")).agg(F.min("id").alias("_meant")).join(proven, "_e")
    shown = F.coalesce((F.col("id") == F.col("_meant")) & (F.col("_proven") > F.coalesce("born", F.lit(-1))), F.lit(False))
    accounts = accounts.join(meant, F.col("email") == F.col("_e"), "left").withColumn(
        "email_verified", F.when(shown, True).otherwise(F.col("email_verified"))).select(*users.columns, "born")

    stubs = created.select(event_uuid("profile").alias("id"), event_uuid("user").alias("user_id"), "first_name", "last_name",
                           F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    rejects = signups.filter("not accepted").select("seq", F.lit("signup").alias("kind"), F.array_join("reasons", ",").alias("reason"))
    return {"users": accounts, "oauth_accounts": links, "profile_stubs": stubs,
            "rejects": rejects.unionByName(bad_logins.select("seq", "kind", "reason"))}


def apply_account_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Bring new and newly verified users into the next users table."""
    t = catalog(spark, source)
    events = materialize(distinct_events(t.table("api_events"), ACCOUNT_KINDS), "account_events")
    tables = replay_accounts(t.table("users"), events)
    written = write_tables(spark, new_output_dir(spark, "accounts", out), {**tables, "users": tables["users"].drop("born")})
    return written["users"].select("email", "role", "status", "email_verified", "created_at")
