"""Billing: order pricing, gateway-callback verification, settlement and grants.

Callbacks are an append-only log.  ``verify_callbacks`` normalises each
gateway's raw payload (a ``map<string,string>``) to (order_id, is_success,
txn_id, gateway_status) with Spark expressions only; ``settle`` replays the
verified callbacks per order in seq order; subscriptions, wallets and
receipts are granted only for *newly* settled orders, so replaying the same
log grants nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import ordering
from hirelake.functions.ordering import attach_group_values
from hirelake.functions.crypto import aes128_cbc_zero_iv_decrypt, hmac_sha256_hex
from hirelake.functions.text import capitalize_first
from hirelake.functions.values import DIGITS_TEXT, as_decimal, body, utc_date
from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed, with_reason

GATEWAYS = ["razorpay", "paytm", "ccavenue", "freecash", "payu"]

# Plan catalogue: plan id, price in INR, credits granted, job-posting limit.
PLANS = [
    ("basic", 999, 10, 5),
    ("standard", 2499, 30, 15),
    ("premium", 4999, 100, 50),
    ("enterprise", 9999, 300, 200),
]
PRICE_PER_CREDIT = 10
SUBSCRIPTION_DAYS = 30

# PayU response-hash fields after the salt, in hashing order.
PAYU_REVERSE_FIELDS = ["status", "udf10", "udf9", "udf8", "udf7", "udf6", "udf5", "udf4",
                       "udf3", "udf2", "udf1", "email", "firstname", "productinfo", "amount",
                       "txnid"]


@dataclass(frozen=True)
class GatewaySecrets:
    razorpay: str
    paytm: str
    freecash: str
    payu_key: str
    payu_salt: str
    ccavenue: str


# Sandbox credentials that sign the bundled sample callback log.
SANDBOX_SECRETS = GatewaySecrets(
    razorpay="rzp-test-secret-7f3a", paytm="ptm-test-key-19c2", freecash="fc-test-secret-55d0",
    payu_key="payu-test-key", payu_salt="payu-test-salt-8e1b", ccavenue="ccav-test-key-0a9c")


def _plan_lookup(plan: Column, field: int):
    expr = None
    for row in PLANS:
        expr = (F.when(plan == row[0], F.lit(row[field])) if expr is None
                else expr.when(plan == row[0], F.lit(row[field])))
    return expr


def plan_amount(plan: Column) -> Column:
    return _plan_lookup(plan, 1)


def plan_credits(plan: Column) -> Column:
    return _plan_lookup(plan, 2)


def plan_job_limit(plan: Column) -> Column:
    return _plan_lookup(plan, 3)


def known_plan(plan: Column) -> Column:
    return F.coalesce(plan.isin(*[p[0] for p in PLANS]), F.lit(False))


# --- pricing ---------------------------------------------------------------------------

def price_requests(events: DataFrame, description_suffix: str = ""
                   ) -> tuple[DataFrame, DataFrame]:
    """Pending orders priced by plan, else at 10 per credit; bad gateways, unknown
    plans, bad credit counts and empty requests are rejected."""
    ev = events.filter(F.col("kind") == "order_request")
    gateway, plan, credits = body("gateway"), body("plan_id"), body("credits")
    plan_given = F.coalesce(plan != "", F.lit(False))
    credits_given = F.coalesce(credits != "", F.lit(False))
    credit_count = F.when(credits.rlike(DIGITS_TEXT), credits.try_cast("int"))
    # Priced as a decimal: an int product would overflow and stop the whole job.
    credit_price = (credit_count.cast("decimal(12,0)") * PRICE_PER_CREDIT).try_cast("decimal(12,2)")
    reason = (F.when(~F.coalesce(gateway.isin(*GATEWAYS), F.lit(False)), "bad_gateway")
              .when(plan_given & ~known_plan(plan), "unknown_plan")
              .when(~plan_given & ~credits_given, "no_plan_or_credits")
              .when(~plan_given & ~F.coalesce((credit_count > 0) & credit_price.isNotNull(), F.lit(False)),
                    "bad_credits"))
    ok = F.coalesce(reason.isNull(), F.lit(False))
    rejects = with_reason(ev.filter(~ok), reason)
    good = ev.filter(ok)
    by_plan = plan_given
    amount = F.when(by_plan, plan_amount(plan)).otherwise(credit_price)
    description = F.when(by_plan, F.concat(capitalize_first(plan), F.lit(" Plan"))).otherwise(
        F.concat(credit_count.cast("string"), F.lit(" Credits")))
    orders = good.select(
        body("order_id").alias("order_id"), F.col("actor_id").alias("user_id"),
        gateway.alias("gateway"), F.when(by_plan, plan).alias("plan_id"),
        F.when(by_plan, plan_credits(plan)).otherwise(credit_count).cast("int").alias("credits"),
        amount.cast("decimal(12,2)").alias("amount"), F.lit("pending").alias("status"),
        F.concat(description, F.lit(description_suffix)).alias("description"),
        F.lit("INR").alias("currency"), body("gateway_order_id").alias("gateway_order_id"),
        F.col("received_at").alias("created_at"), "seq")
    return orders, rejects


def price_orders(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Price order requests by plan or credits and emit pending orders."""
    t = catalog(spark, source)
    orders, rejects = price_requests(feed(t, "order_request"))
    written = write_tables(spark, new_output_dir(spark, "orders", out),
                           {"new_orders": orders, "rejects": rejects})
    return written["new_orders"].select("order_id", "user_id", "gateway", "plan_id", "credits",
                                        "amount", "status", "description")


PRICE_ORDERS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM api_events WHERE kind = 'order_request'),
p(plan_id, amount, credits) AS (VALUES ('basic', 999, 10), ('standard', 2499, 30),
  ('premium', 4999, 100), ('enterprise', 9999, 300)),
x AS (SELECT e.*, body['gateway'] g, body['plan_id'] pl, body['credits'] cr,
             CASE WHEN regexp_full_match(body['credits'], '[0-9]+')
                  THEN TRY_CAST(body['credits'] AS INTEGER) END n FROM e)
SELECT x.body['order_id'] AS order_id, x.actor_id AS user_id, x.g AS gateway,
       CASE WHEN COALESCE(x.pl, '') <> '' THEN x.pl END AS plan_id,
       (CASE WHEN COALESCE(x.pl, '') <> '' THEN p.credits ELSE x.n END)::INTEGER AS credits,
       (CASE WHEN COALESCE(x.pl, '') <> '' THEN p.amount ELSE x.n * 10 END)::DECIMAL(12,2)
         AS amount, 'pending' AS status,
       CASE WHEN COALESCE(x.pl, '') <> '' THEN upper(x.pl[1]) || x.pl[2:] || ' Plan'
            ELSE x.n::VARCHAR || ' Credits' END AS description
FROM x LEFT JOIN p ON p.plan_id = x.pl
WHERE x.g IN ('razorpay', 'paytm', 'ccavenue', 'freecash', 'payu')
  AND ((COALESCE(x.pl, '') <> '' AND p.plan_id IS NOT NULL)
       OR (COALESCE(x.pl, '') = '' AND x.n > 0))
"""


# --- verification ---------------------------------------------------------------------

def _sorted_other_keys(exclude: str) -> Column:
    return F.array_sort(F.filter(F.map_keys(F.col("body")), lambda k: k != F.lit(exclude)))


def _value_text(k: Column) -> Column:
    # Missing/NULL values render as the text 'null', as the gateways sign them.
    return F.coalesce(F.col("body")[k], F.lit("null"))


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _ccavenue_field(plain: Column, key: str) -> Column:
    """Last value of ``key`` in decrypted ``k=v&k=v`` text (URL-decoded, '+' kept)."""
    pairs = F.transform(F.split(plain, "&"), lambda p: F.split(p, "=", -1))

    def decode(c: Column) -> Column:
        return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))

    hits = F.filter(pairs, lambda kv: decode(kv[0]) == F.lit(key))
    last = F.element_at(hits, -1)
    return F.when(F.size(hits) > 0, F.coalesce(decode(F.coalesce(F.try_element_at(last, F.lit(2)),
                                                                  F.lit(""))), F.lit("")))


def verify_rows(callbacks: DataFrame, orders: DataFrame,
                secrets: GatewaySecrets = SANDBOX_SECRETS) -> tuple[DataFrame, DataFrame]:
    """(verified, rejects): one verified row per callback of a known gateway."""
    cb = callbacks.filter(F.col("kind") == "payment_callback").withColumn(
        "_gateway", F.coalesce(F.col("gateway"), body("gateway")))
    known = F.coalesce(F.col("_gateway").isin(*GATEWAYS), F.lit(False))
    rejects = with_reason(cb.filter(~known), "unknown_gateway").drop("_gateway")
    cb = cb.filter(known)
    g = F.col("_gateway")

    # razorpay: HMAC of "order_id|payment_id".
    rzp_order, rzp_pay = body("razorpay_order_id"), body("razorpay_payment_id")
    rzp_valid = F.coalesce(hmac_sha256_hex(secrets.razorpay, F.concat_ws(
        "|", F.coalesce(rzp_order, F.lit("undefined")), F.coalesce(rzp_pay, F.lit("undefined"))))
        == body("razorpay_signature"), F.lit(False))
    # paytm: SHA-256 of sorted values joined by '|' plus '|secret', then 'Z'.
    ptm_text = F.concat(F.array_join(F.transform(_sorted_other_keys("CHECKSUMHASH"), _value_text),
                                     "|"), F.lit("|" + secrets.paytm))
    ptm_valid = F.coalesce(F.concat(F.sha2(ptm_text, 256), F.lit("Z")) == body("CHECKSUMHASH"),
                           F.lit(False))
    # freecash: HMAC of sorted "k=v" pairs joined by '&'.
    fc_text = F.array_join(F.transform(_sorted_other_keys("signature"),
                                       lambda k: F.concat(k, F.lit("="), _value_text(k))), "&")
    fc_valid = F.coalesce(hmac_sha256_hex(secrets.freecash, fc_text) == body("signature"),
                          F.lit(False))
    # payu: SHA-512 of [additionalCharges|]salt|status|udf10..udf1|...|txnid|key.
    payu_fields = [F.lit(secrets.payu_salt)] + [
        F.coalesce(body(f), F.lit("")) for f in PAYU_REVERSE_FIELDS] + [F.lit(secrets.payu_key)]
    payu_text = F.concat_ws("|", *payu_fields)
    extra = _nonempty(body("additionalCharges"))
    payu_text = F.when(extra.isNotNull(), F.concat_ws("|", extra, payu_text)).otherwise(payu_text)
    payu_valid = F.coalesce(F.sha2(payu_text, 512) == F.coalesce(body("hash"), F.lit("")),
                            F.lit(False))
    payu_status = F.coalesce(_nonempty(body("status")), F.lit("failed"))
    # ccavenue: AES-128-CBC decryption of encResp.
    plain = aes128_cbc_zero_iv_decrypt(body("encResp"), secrets.ccavenue)
    cc_status = _ccavenue_field(plain, "order_status")

    signature_valid = (F.when(g == "razorpay", rzp_valid).when(g == "paytm", ptm_valid)
                       .when(g == "freecash", fc_valid).when(g == "payu", payu_valid)
                       .otherwise(plain.isNotNull()))
    is_success = (F.when(g == "razorpay", rzp_valid)
                  .when(g == "paytm", ptm_valid & F.coalesce(body("STATUS") == "TXN_SUCCESS",
                                                             F.lit(False)))
                  .when(g == "freecash", fc_valid & F.coalesce(body("status") == "SUCCESS",
                                                               F.lit(False)))
                  .when(g == "payu", payu_valid & (F.lower(payu_status) == "success"))
                  .otherwise(F.coalesce(cc_status == "Success", F.lit(False))))
    raw_order = (F.when(g == "razorpay", rzp_order).when(g == "paytm", body("ORDERID"))
                 .when(g == "freecash", body("order_id")).when(g == "payu", body("txnid"))
                 .otherwise(_ccavenue_field(plain, "order_id")))
    txn_id = (F.when(g == "razorpay", rzp_pay).when(g == "paytm", body("TXNID"))
              .when(g == "freecash", body("transaction_id"))
              .when(g == "payu", F.coalesce(_nonempty(body("mihpayid")), body("bank_ref_num")))
              .otherwise(_ccavenue_field(plain, "tracking_id")))
    gateway_status = (F.when(g == "razorpay", F.when(rzp_valid, "SUCCESS").otherwise("FAILED"))
                      .when(g == "paytm", body("STATUS")).when(g == "freecash", body("status"))
                      .when(g == "payu", payu_status).otherwise(cc_status))
    rows = cb.select("seq", "received_at", g.alias("gateway"), raw_order.alias("_raw_order"),
                     is_success.alias("is_success"), signature_valid.alias("signature_valid"),
                     txn_id.alias("txn_id"), gateway_status.alias("gateway_status"))
    # razorpay names the gateway's order id; map it to ours, matching the
    # gateway's id first and our own id second, in one lookup table.
    lookup = (orders.filter(F.col("gateway_order_id").isNotNull())
              .select(F.col("gateway_order_id").alias("_k"), F.lit(0).alias("_pri"), "order_id")
              .unionByName(orders.filter(F.col("order_id").isNotNull())
                           .select(F.col("order_id").alias("_k"), F.lit(1).alias("_pri"),
                                   "order_id"))
              .groupBy("_k").agg(F.min_by("order_id", F.struct("_pri", "order_id"))
                                 .alias("_ours")))
    rzp = F.col("gateway") == "razorpay"
    rows = rows.join(lookup, rzp & (F.col("_raw_order") == F.col("_k")), "left")
    order_id = F.when(rzp, F.coalesce(F.col("_ours"), F.col("_raw_order"))
                      ).otherwise(F.col("_raw_order"))
    verified = rows.select("seq", "received_at", "gateway", order_id.alias("order_id"),
                           "is_success", "signature_valid", "txn_id", "gateway_status")
    return verified, rejects


def verify_callbacks(spark: SparkSession, source, secrets: GatewaySecrets = SANDBOX_SECRETS,
                     out: str | None = None) -> DataFrame:
    """Normalise and verify every raw gateway callback."""
    t = catalog(spark, source)
    verified, rejects = verify_rows(feed(t, "payment_callback"), t.table("payment_orders"),
                                    secrets)
    written = write_tables(spark, new_output_dir(spark, "callbacks", out),
                           {"verified": verified, "rejects": rejects})
    return written["verified"].select("seq", "gateway", "order_id", "is_success",
                                      "signature_valid", "txn_id", "gateway_status")


# --- settlement -------------------------------------------------------------------------

def settle(orders: DataFrame, verified: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay verified callbacks per order in seq order.

    Returns (orders with new status, per-callback outcomes, rejects).  An order
    already 'success' ignores every callback; otherwise the first success is
    final and later callbacks are duplicates; without a success the last
    failure sets 'failed' with its txn id and status."""
    known_ids = orders.select(F.col("order_id").alias("_oid"),
                              F.col("status").alias("_prior")).dropDuplicates(["_oid"])
    cb = verified.join(known_ids, verified["order_id"] == known_ids["_oid"], "left")
    rejects = with_reason(cb.filter(F.col("_oid").isNull()), "unknown_order").drop(
        "_oid", "_prior")
    cb = cb.filter(F.col("_oid").isNotNull())
    cb = attach_group_values(cb, ["order_id"],
                             {"_first_ok": F.min(F.when(F.col("is_success"), F.col("seq")))})
    already = F.coalesce(F.col("_prior") == "success", F.lit(False))
    outcomes = cb.withColumn(
        "outcome",
        F.when(already, "duplicate")
        .when(F.col("_first_ok").isNotNull() & (F.col("seq") > F.col("_first_ok")), "duplicate")
        .when(F.col("is_success"), "settled").otherwise("failed"))
    ok = F.col("outcome") == "settled"
    fail = F.col("outcome") == "failed"
    per = outcomes.groupBy(F.col("order_id").alias("_k")).agg(
        F.min_by(F.when(ok, F.struct("txn_id", "gateway_status", "received_at", "seq")),
                 F.when(ok, F.col("seq"))).alias("_ok"),
        F.max_by(F.when(fail, F.struct("txn_id", "gateway_status")),
                 F.when(fail, F.col("seq"))).alias("_fail"),
        F.count_if(F.col("outcome") == "duplicate").alias("_dups"))
    merged = orders.join(per, orders["order_id"] == per["_k"], "left")
    settled = F.col("_ok").isNotNull()
    failed = ~settled & F.col("_fail").isNotNull()
    cols = []
    for c in orders.columns:
        if c == "status":
            cols.append(F.when(settled, F.lit("success")).when(failed, F.lit("failed"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "gateway_txn_id":
            cols.append(F.when(settled, F.col("_ok.txn_id")).when(failed, F.col("_fail.txn_id"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "gateway_status":
            cols.append(F.when(settled, F.col("_ok.gateway_status"))
                        .when(failed, F.col("_fail.gateway_status")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.col(c))
        else:
            cols.append(F.col(c))
    new_orders = merged.select(
        *cols, settled.alias("newly_settled"), F.col("_ok.received_at").alias("settled_at"),
        F.col("_ok.seq").alias("settled_seq"),
        F.coalesce(F.col("_dups"), F.lit(0)).cast("bigint").alias("duplicates"))
    return new_orders, outcomes.drop("_oid", "_prior", "_first_ok"), rejects


def settle_orders(spark: SparkSession, source, secrets: GatewaySecrets = SANDBOX_SECRETS,
                  out: str | None = None) -> DataFrame:
    """Settle orders from verified callbacks in arrival order."""
    t = catalog(spark, source)
    # Both outputs come from the same verification; keep it while they are written.
    verified, _ = verify_rows(feed(t, "payment_callback"), t.table("payment_orders"), secrets)
    verified = verified.persist()
    orders, _, rejects = settle(t.table("payment_orders"), verified)
    written = write_tables(spark, new_output_dir(spark, "settlement", out),
                           {"payment_orders": orders, "rejects": rejects})
    verified.unpersist()
    return written["payment_orders"].select("order_id", "status", "gateway_txn_id",
                                            "gateway_status", "newly_settled", "duplicates")


def subscriptions_from(settled: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Each user's latest newly settled known-plan order as an active 30-day plan.
    With order_id among ``keys`` there is one row for each order instead."""
    plan_orders = settled.filter(F.col("newly_settled") & known_plan(F.col("plan_id")))
    latest = plan_orders.groupBy(*keys).agg(F.max_by(
        F.struct("plan_id", "order_id", "settled_at", "settled_seq"),
        F.struct("settled_at", "settled_seq")).alias("_s"))
    started = F.col("_s.settled_at")
    return latest.select(
        "user_id", F.col("_s.plan_id").alias("plan_id"), F.col("_s.order_id").alias("order_id"),
        F.lit("active").alias("status"),
        plan_credits(F.col("_s.plan_id")).cast("int").alias("credits_allocated"),
        plan_job_limit(F.col("_s.plan_id")).cast("int").alias("job_limit"),
        started.alias("started_at"),
        (started + F.make_dt_interval(F.lit(SUBSCRIPTION_DAYS))).alias("expires_at"))


def wallets_from(settled: DataFrame) -> DataFrame:
    """Credits granted per user over newly settled orders."""
    grant = F.when(known_plan(F.col("plan_id")), plan_credits(F.col("plan_id"))).otherwise(
        F.coalesce(F.col("credits"), F.lit(0)))
    return settled.filter(F.col("newly_settled")).groupBy("user_id").agg(
        F.sum(grant.cast("bigint")).alias("balance"))


def receipts_from(settled: DataFrame, users: DataFrame, profiles: DataFrame) -> DataFrame:
    """One receipt record per newly settled order (nothing is sent)."""
    from hirelake.operators.companies import latest_profile
    new = settled.filter(F.col("newly_settled"))
    emails = users.select(F.col("id").alias("_uid"), "email")
    names = latest_profile(profiles, ["first_name"]).select(F.col("user_id").alias("_pu"), "first_name")
    rows = (new.join(emails, new["user_id"] == emails["_uid"], "left")
            .join(names, new["user_id"] == names["_pu"], "left"))
    item = F.when(known_plan(F.col("plan_id")),
                  F.concat(capitalize_first(F.col("plan_id")), F.lit(" Plan"))).otherwise(
        F.concat(F.coalesce(F.col("credits").cast("string"), F.lit("null")), F.lit(" Credits")))
    return rows.select("order_id", "email", "first_name", "amount", "gateway",
                       item.alias("item"))


def _settled_orders(t, secrets: GatewaySecrets) -> DataFrame:
    verified, _ = verify_rows(feed(t, "payment_callback"), t.table("payment_orders"), secrets)
    orders, _, _ = settle(t.table("payment_orders"), verified)
    return orders


def activate_subscriptions(spark: SparkSession, source,
                           secrets: GatewaySecrets = SANDBOX_SECRETS,
                           out: str | None = None) -> DataFrame:
    """Subscriptions from each user's latest newly settled plan order."""
    t = catalog(spark, source)
    subs = subscriptions_from(_settled_orders(t, secrets))
    written = write_tables(spark, new_output_dir(spark, "subscriptions", out),
                           {"user_subscriptions": subs})
    return written["user_subscriptions"]


def wallet_balances(spark: SparkSession, source, secrets: GatewaySecrets = SANDBOX_SECRETS,
                    out: str | None = None) -> DataFrame:
    """Wallet balances credited once per newly settled order."""
    t = catalog(spark, source)
    wallets = wallets_from(_settled_orders(t, secrets))
    written = write_tables(spark, new_output_dir(spark, "wallets", out),
                           {"credit_wallets": wallets})
    return written["credit_wallets"]


def payment_receipts(spark: SparkSession, source,
                     secrets: GatewaySecrets = SANDBOX_SECRETS) -> DataFrame:
    """Receipt records for newly settled orders, for a mailer to send."""
    t = catalog(spark, source)
    return receipts_from(_settled_orders(t, secrets), t.table("users"), t.table("user_profiles"))


def active_subscriptions(spark: SparkSession, source, as_of=None,
                         secrets: GatewaySecrets = SANDBOX_SECRETS) -> DataFrame:
    """Subscriptions active at ``as_of`` (expires strictly after it), with the
    paying order's gateway.  ``as_of`` defaults to the log's last arrival."""
    t = catalog(spark, source)
    subs = subscriptions_from(_settled_orders(t, secrets))
    if as_of is None:
        instant = F.lit(t.table("api_events").agg(F.max("received_at")).first()[0])
    else:
        instant = F.lit(as_of).cast("timestamp")
    live = subs.filter((F.col("status") == "active") & (F.col("expires_at") > instant))
    gateways = t.table("payment_orders").select(F.col("order_id").alias("_o"), "gateway"
                                                ).dropDuplicates(["_o"])
    return live.join(gateways, live["order_id"] == gateways["_o"], "left").select(
        "user_id", "plan_id", "expires_at", "gateway")


def payment_history(spark: SparkSession, source, n: int = 50) -> DataFrame:
    """Each user's latest n orders in any status."""
    t = catalog(spark, source)
    latest = ordering.first_rows_per_group(
        t.table("payment_orders"), ["user_id"],
        [F.col("created_at").desc_nulls_first(), F.col("order_id").asc()], n)
    return latest.select("user_id", "position", "order_id", "amount", "status", "gateway",
                         "created_at")


PAYMENT_HISTORY_SQL = """
SELECT * FROM (
  SELECT user_id, (ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST,
          order_id))::INT AS position, order_id, amount, status, gateway, created_at
  FROM payment_orders) WHERE position <= 50
"""


def order_status(lookups: DataFrame, orders: DataFrame) -> DataFrame:
    """Status of each looked-up (order_id, user_id): found only when the order
    belongs to that user."""
    mine = orders.select(F.col("order_id").alias("_o"), F.col("user_id").alias("_u"), "status",
                         "amount", "gateway").dropDuplicates(["_o", "_u"])
    rows = lookups.join(mine, (lookups["order_id"] == mine["_o"])
                        & (lookups["user_id"] == mine["_u"]), "left")
    return rows.select("order_id", "user_id", F.col("_o").isNotNull().alias("found"), "status",
                       "amount", "gateway")


def gateway_health(spark: SparkSession, source,
                   secrets: GatewaySecrets = SANDBOX_SECRETS) -> DataFrame:
    """Per gateway and UTC day of arrival: callbacks, verified successes, bad
    signatures, unknown orders and duplicates after an order's first success."""
    t = catalog(spark, source)
    verified, _ = verify_rows(feed(t, "payment_callback"), t.table("payment_orders"), secrets)
    _, outcomes, rejects = settle(t.table("payment_orders"), verified)
    tagged = (outcomes.select("gateway", "received_at", "is_success", "signature_valid",
                              F.col("outcome"))
              .unionByName(rejects.select("gateway", "received_at", "is_success",
                                          "signature_valid", F.lit("unknown_order")
                                          .alias("outcome"))))
    return tagged.groupBy("gateway", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("callbacks"),
        F.count_if(F.col("is_success")).alias("successes"),
        F.count_if(~F.col("signature_valid")).alias("bad_signature"),
        F.count_if(F.col("outcome") == "unknown_order").alias("unknown_order"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"))


# --- reconciliation -----------------------------------------------------------------------

def find_payment_issues(verified: DataFrame, callbacks: DataFrame, orders: DataFrame) -> DataFrame:
    """Every successful callback with what is wrong about it, held against its order: settlement
    compares neither the amount nor the gateway.  Of orders that share an order_id the one with the
    smallest id counts."""
    paid = F.when(F.col("gateway") == "paytm", body("TXNAMOUNT")).when(
        F.col("gateway").isin("freecash", "payu"), body("amount"))
    bodies = callbacks.select(F.col("seq").alias("_seq"), "body")
    good = verified.filter("is_success").join(bodies, F.col("seq") == F.col("_seq")).select(
        "seq", "gateway", "order_id", as_decimal(paid, "decimal(12,2)").alias("paid_amount"))
    good = attach_group_values(good, ["order_id"], {"_first": F.min("seq")})
    order = orders.groupBy(F.col("order_id").alias("_order")).agg(
        F.min_by(F.struct("gateway", "amount", "status"), "id").alias("_o"))
    known = F.col("_order").isNotNull()
    issues = {
        "amount": known & (F.col("paid_amount") != F.col("_o.amount")),
        "gateway": known & (F.col("gateway") != F.col("_o.gateway")),
        "refunded": known & (F.col("_o.status") == "refunded"),
        "repeat": known & (F.col("seq") > F.col("_first")),
        "unknown_order": ~known,
    }
    return good.join(order, F.col("order_id") == F.col("_order"), "left").select(
        "seq", "gateway", "order_id", "paid_amount",
        F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in issues.items()])).alias("issues"))


def reconcile_payments(spark: SparkSession, source, secrets: GatewaySecrets = SANDBOX_SECRETS) -> DataFrame:
    """Every successful gateway payment with what finance must look into."""
    t = catalog(spark, source)
    callbacks, orders = feed(t, "payment_callback"), t.table("payment_orders")
    verified, _ = verify_rows(callbacks, orders, secrets)
    return find_payment_issues(verified, callbacks, orders)
