"""Replay every change request of the event log onto all snapshot tables.

Requests are first scoped to the roles allowed in their area; then each
table's replays run in dependency order (accounts before what they ask for, companies before the jobs they
own, jobs before applications to them), each consuming the previous step's
output.  The result is that of replaying all kinds in arrival order: a row that
the log creates exists for later requests only, and a review's submissions,
moderation and deletion count in the order they came.  The next snapshot of
every table and all rejects are written as one committed set.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import billing, changes
from hirelake.operators.views import add_logged_views
from hirelake.plans.account_changes import replay_accounts
from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import distinct_events


# Kinds that create rows, and what the new row's id is made from.
CREATING_KINDS = {"company_update": "company", "job_post": "job", "application_submit": "application",
                  "review_submit": "review"}
# Kinds that an employer may only ask for through a company.
COMPANY_KINDS = ["job_post", "job_update", "application_status", "review_respond"]


def split_early(events: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, rejects): a request comes too early if the row it names, or the company
    its actor works through, is only created by a later request."""
    prefix = F.coalesce(*[F.when(F.col("kind") == k, F.lit(p)) for k, p in CREATING_KINDS.items()])
    born = events.filter(F.col("kind").isin(*CREATING_KINDS)).withColumn("_p", prefix).select(
        F.coalesce(*[F.when(F.col("_p") == p, changes.event_uuid(p)) for p in CREATING_KINDS.values()]).alias("_id"),
        F.col("seq").alias("_born"))
    settled = companies.select(F.col("owner_id").alias("actor_id"))
    founded = (events.filter("kind = 'company_update'").join(settled, "actor_id", "left_anti")
               .groupBy(F.col("actor_id").alias("_founder")).agg(F.min("seq").alias("_founded")))
    joined = (events.join(born, F.col("target_id") == F.col("_id"), "left")
              .join(founded, (F.col("actor_id") == F.col("_founder")) & F.col("kind").isin(*COMPANY_KINDS), "left"))
    early = F.coalesce(F.greatest("_born", "_founded") >= F.col("seq"), F.lit(False))
    return (joined.filter(~early).select(*events.columns),
            joined.filter(early).select(*events.columns, F.lit("not_there_yet").alias("reason")))


def replay_reviews(reviews: DataFrame, companies: DataFrame, users: DataFrame, events: DataFrame,
                   keep: Callable[[str, DataFrame], DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """(reviews after all requests in arrival order, rejects by kind).

    A deleted review is gone, and the next submission starts a new one.  Lives of reviews are
    followed from deletion to next submission, all at once; the number of steps is how often
    one pair of company and user went through that.  What then counts are the requests
    that came within the life of a review that stays."""
    submits, moderation = [events.filter(F.col("kind") == k) for k in ("review_submit", "review_moderate")]
    _, bad_submits = changes.replay_review_submits(reviews, companies, submits)
    _, bad_moderation = changes.replay_moderation(reviews, users, moderation)
    submits = keep("review_submits", submits.join(bad_submits.select("seq"), "seq", "left_anti"))
    moderation = keep("review_moderation", moderation.join(bad_moderation.select("seq"), "seq", "left_anti"))
    deletes = moderation.filter(F.col("body")["action"] == "delete").select(F.col("target_id").alias("id"), "seq")
    asked = submits.select(F.col("target_id").alias("company_id"), F.col("actor_id").alias("user_id"), "seq")

    pair = ["company_id", "user_id"]
    begun = lambda rows: rows.groupBy(*pair).agg(F.min("seq").alias("since")).select(
        changes.event_uuid("review", F.col("since")).alias("id"), *pair, "since")
    stored = reviews.select("id", *pair, F.lit(-1).cast("long").alias("since"))
    lives = stored.unionByName(begun(asked.join(stored, pair, "left_anti")))
    staying, step = [], 0
    while True:
        ends = deletes.join(lives.select("id", "since"), "id").filter("seq > since").groupBy("id").agg(F.min("seq").alias("until"))
        ended = keep(f"review_lives_{step}", lives.join(ends, "id", "left"))
        staying.append(ended.filter("until is null").drop("until"))
        gone = ended.filter("until is not null").select(*pair, "until")
        if gone.isEmpty():
            break
        lives, step = begun(asked.join(gone, pair).filter("seq > until")), step + 1
    alive = keep("review_lives", reduce(DataFrame.unionByName, staying))

    kept = reviews.join(alive.select("id"), "id", "left_semi").select(*reviews.columns)
    since = alive.select(F.col("company_id").alias("_c"), F.col("user_id").alias("_u"), F.col("since").alias("_since"), F.col("id").alias("_id"))
    within = submits.join(since, (F.col("target_id") == F.col("_c")) & (F.col("actor_id") == F.col("_u")) & (F.col("seq") >= F.col("_since")))
    after, _ = changes.replay_review_submits(kept, companies, within.select(*submits.columns))
    after = keep("reviews_submitted", after)
    # A submission sets the review back to pending, so only later decisions hold.
    last = within.groupBy(F.col("_id").alias("_last_id")).agg(F.max("seq").alias("_last"))
    standing = moderation.join(last, F.col("target_id") == F.col("_last_id"), "left").filter(
        "_last is null or seq > _last").select(*moderation.columns)
    after, _ = changes.replay_moderation(after, users, standing)
    after, bad_responses = changes.replay_review_responses(after, companies, events)
    return after, [bad_submits, bad_moderation, bad_responses]


def replay_all(t, keep: Callable[[str, DataFrame], DataFrame] | None = None,
               secrets: billing.GatewaySecrets = billing.SANDBOX_SECRETS) -> tuple[dict[str, DataFrame], DataFrame]:
    """(next snapshots by table, all rejects with their kind and reason).

    ``keep(name, df)`` may write an intermediate table and return the written
    copy, so later steps read it instead of recomputing its lineage."""
    keep = keep or (lambda name, df: df)
    events = keep("events", distinct_events(t.table("api_events")))
    kinds = [k for ks in changes.AREA_KINDS.values() for k in ks]
    accounts = replay_accounts(t.table("users"), events)
    users = keep("accounts", accounts["users"])
    roles = users.select(F.col("id").alias("_uid"), F.col("role").alias("_role"), F.col("born").alias("_since"))
    scoped = events.filter(F.col("kind").isin(*kinds)).join(
        roles, F.col("actor_id") == F.col("_uid"), "left")
    allowed = changes.role_allowed(changes.area_of_kind(), F.col("_role")) & (F.coalesce("_since", F.lit(-1)) < F.col("seq"))
    rejects = [accounts["rejects"], scoped.filter(~allowed).drop("_uid", "_role", "_since")
               .withColumn("reason", F.lit("role_not_allowed"))]
    ok = scoped.filter(allowed).drop("_uid", "_role", "_since")

    ok, r = split_early(keep("scoped_events", ok), t.table("companies"))
    ok = keep("timely_events", ok)
    rejects.append(r)
    companies, r = changes.replay_company_changes(t.table("companies"), ok)
    companies = keep("companies", companies)
    rejects.append(r)
    jobs, job_skills, r, _ = changes.replay_job_posts(t.table("jobs"), companies, ok)
    rejects.append(r)
    jobs, r = changes.replay_job_updates(jobs, companies, ok)
    rejects.append(r)
    jobs = keep("jobs", add_logged_views(jobs, events.filter(F.col("kind") == "job_view")))
    apps, r = changes.replay_application_submits(t.table("job_applications"), jobs, ok)
    rejects.append(r)
    apps = keep("applications_submitted", apps)
    apps, r = changes.replay_application_status(apps, jobs, companies, ok)
    rejects.append(r)
    reviews, bad = replay_reviews(t.table("company_reviews"), companies, t.table("users"), ok, keep)
    rejects += bad
    profiles = t.table("user_profiles")
    profiles = profiles.unionByName(accounts["profile_stubs"], allowMissingColumns=True).select(*profiles.columns)
    profiles, r = changes.replay_profile_updates(profiles, ok)
    rejects.append(r)
    skills, r = changes.replay_skill_changes(t.table("candidate_skills"), t.table("skills"), ok)
    rejects.append(r)
    saved, r = changes.replay_saved_jobs(ok)
    rejects.append(r)

    new_orders, r = billing.price_requests(events)
    rejects.append(r)
    types = dict(t.table("payment_orders").dtypes)
    priced = new_orders.select(*[
        (F.col(c) if c in new_orders.columns else
         F.col("created_at") if c == "updated_at" else F.lit(None)).cast(types[c]).alias(c)
        for c in t.table("payment_orders").columns if c != "id"],
        changes.event_uuid("order").alias("id"))
    orders = t.table("payment_orders").unionByName(priced)
    orders = keep("priced_orders", orders)
    verified, r = billing.verify_rows(events, orders, secrets)
    rejects.append(r)
    # A callback that came before its order was placed names an unknown order.
    placed = new_orders.join(t.table("payment_orders").select("order_id"), "order_id", "left_anti").groupBy(
        F.col("order_id").alias("_order")).agg(F.min("seq").alias("_placed"))
    verified = keep("verified_callbacks", verified.join(placed, F.col("order_id") == F.col("_order"), "left"))
    early = F.coalesce(F.col("_placed") > F.col("seq"), F.lit(False))
    rejects.append(verified.filter(early).withColumn("reason", F.lit("unknown_order")))
    orders, _, r = billing.settle(orders, verified.filter(~early).drop("_order", "_placed"))
    orders = keep("settled_orders", orders)
    rejects.append(r)

    tables = {
        "users": users.drop("born"), "oauth_accounts": accounts["oauth_accounts"], "companies": companies, "jobs": jobs, "job_skills": job_skills,
        "job_applications": apps, "company_reviews": reviews, "user_profiles": profiles,
        "candidate_skills": skills, "saved_jobs": saved,
        "payment_orders": orders.select(*t.table("payment_orders").columns),
        "user_subscriptions": billing.subscriptions_from(orders),
        "credit_wallets": billing.wallets_from(orders),
    }
    reject_rows = reduce(DataFrame.unionByName, [
        r.select("seq", F.col("kind") if "kind" in r.columns else F.lit("payment_callback")
                 .alias("kind"), F.col("reason").cast("string").alias("reason"))
        for r in rejects])
    return tables, reject_rows


def apply_change_requests(spark: SparkSession, source, out: str | None = None,
                          secrets: billing.GatewaySecrets = billing.SANDBOX_SECRETS) -> DataFrame:
    """Write the next snapshot of every table and report rows per table.  Callbacks are verified
    with ``secrets``."""
    t = catalog(spark, source)
    folder = new_output_dir(spark, "next_snapshot", out)

    def keep(name: str, df: DataFrame) -> DataFrame:
        return write_tables(spark, f"{folder}/_staging/{name}", {name: df})[name]

    tables, rejects = replay_all(t, keep, secrets)
    written = write_tables(spark, folder, {**tables, "rejects": rejects})
    counts = [written[name].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows") for name in [*tables, "rejects"]]
    return reduce(DataFrame.unionByName, counts)
