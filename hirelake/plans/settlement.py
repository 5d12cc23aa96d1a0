"""Batch settlement: verify every callback, settle orders in arrival order and
grant subscriptions, credits and receipts exactly once.

All outputs of one run go to a new folder with a commit marker written
last; no input table is overwritten.  Grants come only from orders that
became 'success' in this run, so running again on the output settles and
grants nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.billing import (SANDBOX_SECRETS, GatewaySecrets, receipts_from, settle,
                                        subscriptions_from, verify_rows, wallets_from)
from hirelake.plans.outputs import write_tables
from hirelake.session import new_output_dir
from hirelake.sources.catalog import catalog
from hirelake.sources.events import feed


def settle_payments(spark: SparkSession, source, secrets: GatewaySecrets = SANDBOX_SECRETS,
                    out: str | None = None) -> DataFrame:
    t = catalog(spark, source)
    orders = t.table("payment_orders")
    verified, unknown_gateway = verify_rows(feed(t, "payment_callback"), orders, secrets)
    settled, _, unknown_order = settle(orders, verified)
    folder = new_output_dir(spark, "settle_payments", out)
    # The settled snapshot is written first and read back, so every grant is
    # computed from one materialised settlement.
    snapshot = write_tables(spark, f"{folder}/orders", {"payment_orders": settled})
    settled = snapshot["payment_orders"]
    write_tables(spark, f"{folder}/grants", {
        "rejects": unknown_gateway.select("seq", "gateway", "reason").unionByName(
            unknown_order.select("seq", "gateway", "reason")),
        "user_subscriptions": subscriptions_from(settled),
        "credit_wallets": wallets_from(settled),
        "receipts": receipts_from(settled, t.table("users"), t.table("user_profiles")),
    })
    return settled.select("order_id", "user_id", "status", "gateway_txn_id", "gateway_status",
                          "newly_settled")
