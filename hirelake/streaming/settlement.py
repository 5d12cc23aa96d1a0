"""Continuous payment settlement with exactly-once grants.

Each micro-batch of callbacks is verified.  Only the orders it names are
settled, from its callbacks and the ones that decided each order before (its
first success and last failure), so the result does not depend on the order
in which callbacks arrive, and late ones count without limit.  The batch writes its *changes* to
``batches/<batch_id>/`` (changed orders, new subscriptions, credits added,
receipts, rejects), with the commit marker last, so a batch costs what its
callbacks touch, not the size of the orders table.

Current state is derived from the committed batches: an order is the input
row overlaid with its latest change, a wallet is the sum of its credits,
a subscription is the user's latest one.  A batch replayed after a failure
finds its marker and does nothing.  Credits and receipts are written only in the
batch that settles an order first, so a repeated or late callback never
credits twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.billing import (SANDBOX_SECRETS, GatewaySecrets, receipts_from, settle,
                                        subscriptions_from, verify_rows, wallets_from)
from hirelake.plans.outputs import COMMIT_MARKER, is_committed, write_tables
from hirelake.session import new_output_dir
from hirelake.sources import schemas
from hirelake.sources.catalog import catalog
from hirelake.streaming.common import event_stream, run_to_end

ORDER_COLUMNS = schemas.columns("payment_orders")


def committed_batches(spark: SparkSession, folder: str, below: int | None = None) -> list[int]:
    """Ids of the committed batches (one listing job; the list is one id per batch)."""
    try:
        markers = spark.read.json(f"{folder}/batches/*/{COMMIT_MARKER}")
    except AnalysisException:
        return []
    ids = markers.select(F.regexp_extract(F.input_file_name(), r"/batches/([0-9]+)/", 1)
                         .cast("long").alias("b")).distinct()
    if below is not None:
        ids = ids.filter(F.col("b") < below)
    return sorted(r["b"] for r in ids.collect())


def _changes(spark: SparkSession, folder: str, batches: list[int], name: str) -> DataFrame | None:
    if not batches:
        return None
    return spark.read.parquet(*[f"{folder}/batches/{b}/{name}" for b in batches])


def latest_compaction(spark: SparkSession, folder: str, below: int | None = None) -> int | None:
    """The newest compaction covering only batches below ``below`` (or any)."""
    try:
        markers = spark.read.json(f"{folder}/compacted/*/{COMMIT_MARKER}")
    except AnalysisException:
        return None
    ids = markers.select(F.regexp_extract(F.input_file_name(), r"/compacted/([0-9]+)/", 1)
                         .cast("long").alias("b"))
    if below is not None:
        ids = ids.filter(F.col("b") < below)
    return ids.agg(F.max("b")).first()[0]


def order_state(spark: SparkSession, t, folder: str, below: int | None = None) -> DataFrame:
    """Every order with its latest committed change applied, and whether it was
    settled by the stream (``newly_settled``).  Starts from the newest
    compaction, so only later batches are read."""
    upto = latest_compaction(spark, folder, below)
    if upto is None:
        base = t.table("payment_orders").select(*ORDER_COLUMNS).withColumn(
            "newly_settled", F.lit(False))
    else:
        base = spark.read.parquet(f"{folder}/compacted/{upto}/orders")
    base = base.withColumn("batch_id", F.lit(-1).cast("long"))
    later = [b for b in committed_batches(spark, folder, below) if upto is None or b > upto]
    changes = _changes(spark, folder, later, "order_changes")
    if changes is None:
        return base.drop("batch_id")
    latest = base.unionByName(changes.select(*base.columns)).groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in base.columns if c != "order_id"]), "batch_id").alias("_s"))
    return latest.select("order_id", "_s.*").select(*ORDER_COLUMNS, "newly_settled")


def wallet_state(spark: SparkSession, folder: str) -> DataFrame | None:
    upto = latest_compaction(spark, folder)
    parts = [] if upto is None else [spark.read.parquet(f"{folder}/compacted/{upto}/wallets")]
    later = [b for b in committed_batches(spark, folder) if upto is None or b > upto]
    credits = _changes(spark, folder, later, "credits_added")
    if credits is not None:
        parts.append(credits.select("user_id", "balance"))
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return merged.groupBy("user_id").agg(F.sum("balance").alias("balance"))


def all_subscriptions(spark: SparkSession, folder: str) -> DataFrame | None:
    """The plan of every order the stream has settled.  An earlier success that arrives
    later moves the start of its order's plan, so each order's newest row counts."""
    upto = latest_compaction(spark, folder)
    parts = [] if upto is None else [spark.read.parquet(f"{folder}/compacted/{upto}/subscriptions")]
    later = [b for b in committed_batches(spark, folder) if upto is None or b > upto]
    subs = _changes(spark, folder, later, "new_subscriptions")
    if subs is not None:
        parts.append(subs)
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = merged.groupBy("order_id").agg(F.max_by(
        F.struct(*[c for c in merged.columns if c != "order_id"]), "batch_id").alias("_s"))
    return newest.select("order_id", "_s.*")


def subscription_state(spark: SparkSession, folder: str) -> DataFrame | None:
    """Each user's latest plan."""
    plans = all_subscriptions(spark, folder)
    if plans is None:
        return None
    latest = plans.groupBy("user_id").agg(F.max_by(
        F.struct(*[c for c in plans.columns if c != "user_id"]),
        F.struct("started_at", "order_id")).alias("_s"))
    return latest.select("user_id", "_s.*")


def deciding_callbacks(callbacks: DataFrame) -> DataFrame:
    """The first success and the last failure of each order."""
    ends = callbacks.groupBy(F.col("order_id").alias("_o")).agg(
        F.min(F.when(F.col("is_success"), F.col("seq"))).alias("_ok"),
        F.max(F.when(~F.col("is_success"), F.col("seq"))).alias("_fail"))
    return (callbacks.join(ends, (F.col("order_id") == F.col("_o"))
                           & ((F.col("seq") == F.col("_ok")) | (F.col("seq") == F.col("_fail"))))
            .drop("_o", "_ok", "_fail").dropDuplicates(["seq"]))


def decision_state(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame | None:
    """Callbacks that decided orders in the committed batches."""
    upto = latest_compaction(spark, folder, below)
    parts = [] if upto is None else [spark.read.parquet(f"{folder}/compacted/{upto}/decisions")]
    later = [b for b in committed_batches(spark, folder, below) if upto is None or b > upto]
    decisions = _changes(spark, folder, later, "decisions")
    if decisions is not None:
        parts.append(decisions)
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact_settlement(spark: SparkSession, source, folder: str) -> int | None:
    """Fold every committed batch into one snapshot of orders, wallets and
    subscriptions under ``compacted/<last batch>/`` (commit marker last).  Later
    state reads start there; the batch folders stay as the audit trail."""
    batches = committed_batches(spark, folder)
    if not batches:
        return None
    upto = batches[-1]
    if latest_compaction(spark, folder) == upto:
        return upto
    t = catalog(spark, source)
    tables = {"orders": order_state(spark, t, folder)}
    wallets = wallet_state(spark, folder)
    subs = subscription_state(spark, folder)
    if wallets is not None:
        tables["wallets"] = wallets
    if subs is not None:
        tables["subscriptions"] = all_subscriptions(spark, folder)
    decisions = decision_state(spark, folder)
    if decisions is not None:
        tables["decisions"] = deciding_callbacks(decisions)
    write_tables(spark, f"{folder}/compacted/{upto}", tables, mode="overwrite")
    return upto


def settle_batch(spark: SparkSession, t, folder: str, callbacks: DataFrame, batch_id: int,
                 secrets: GatewaySecrets) -> None:
    target = f"{folder}/batches/{batch_id}"
    if is_committed(spark, target):
        return
    # Every output of the batch reads the batch and its settlement; keep both
    # for the duration of this handler instead of recomputing the stream source.
    callbacks = callbacks.persist()
    if callbacks.isEmpty():
        callbacks.unpersist()
        return
    verified, unknown_gateway = verify_rows(callbacks, t.table("payment_orders"), secrets)
    verified = verified.persist()
    touched = verified.select(F.col("order_id").alias("_t")).distinct()
    earlier = decision_state(spark, folder, below=batch_id)
    known = verified if earlier is None else verified.unionByName(
        earlier.join(touched, F.col("order_id") == F.col("_t"), "left_semi"))
    orders = t.table("payment_orders").select(*ORDER_COLUMNS).join(
        touched, F.col("order_id") == F.col("_t"), "left_semi")
    settled, _, _ = settle(orders, known)
    _, _, unknown_order = settle(orders, verified)
    if earlier is None:
        now = settled.withColumn("_was", F.lit(False)).persist()
    else:
        was = earlier.where("is_success").select(F.col("order_id").alias("_o")).distinct()
        now = (settled.join(was, F.col("order_id") == F.col("_o"), "left")
               .withColumn("_was", F.col("_o").isNotNull()).drop("_o").persist())
    first_time = now.where(~F.col("_was"))
    changed = now.select(*ORDER_COLUMNS, "newly_settled", F.lit(batch_id).cast("long").alias("batch_id"))
    write_tables(spark, target, {
        "order_changes": changed,
        "new_subscriptions": subscriptions_from(now, ("user_id", "order_id")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")),
        "credits_added": wallets_from(first_time),
        "receipts": receipts_from(first_time, t.table("users"), t.table("user_profiles")),
        "decisions": deciding_callbacks(known),
        "rejects": unknown_gateway.select("seq", "gateway", "reason").unionByName(
            unknown_order.select("seq", "gateway", "reason")),
    }, mode="overwrite")
    for df in (now, verified, callbacks):
        df.unpersist()


def start_settlement(spark: SparkSession, source, folder: str,
                     secrets: GatewaySecrets = SANDBOX_SECRETS, events_path: str | None = None,
                     max_files_per_trigger: int | None = None, compact_every: int | None = None):
    """Start settling the callback stream.  With ``compact_every`` the change
    history is compacted after every that-many committed batches."""
    t = catalog(spark, source)
    callbacks = event_stream(spark, t, ["payment_callback"], events_path,
                             max_files_per_trigger, distinct=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        settle_batch(spark, t, folder, batch, batch_id, secrets)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_settlement(spark, t, folder)

    return (callbacks.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(availableNow=True).start())


def stream_settlement(spark: SparkSession, source, out: str | None = None,
                      secrets: GatewaySecrets = SANDBOX_SECRETS,
                      events_path: str | None = None) -> DataFrame:
    """Settle everything that has arrived and return every order's state."""
    folder = new_output_dir(spark, "stream_settlement", out)
    run_to_end(start_settlement(spark, source, folder, secrets, events_path))
    return order_state(spark, catalog(spark, source), folder).select(
        "order_id", "user_id", "status", "gateway_txn_id", "gateway_status", "newly_settled")
