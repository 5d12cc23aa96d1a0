"""Gateway verification against Python's own hashing, and settlement against a
sequential model.  Secrets and payloads are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
from decimal import Decimal

from pyspark.sql import functions as F

from hirelake.functions.crypto import aes128_cbc_zero_iv_decrypt, hmac_sha256_hex
from hirelake.operators import billing
from hirelake.operators.views import add_logged_views
from tests.events import at, event, events_df, table

SECRETS = billing.GatewaySecrets(razorpay="rk-made-up", paytm="pk-made-up", freecash="fk",
                                 payu_key="puk", payu_salt="pus", ccavenue="ck-made-up")


def test_hmac_matches_python(spark):
    long_key = "k" * 100  # longer than one SHA-256 block: hashed first
    msgs = ["", "a|b", "order_1|pay_ü", "x" * 300]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    for key in ("secret", long_key):
        got = [r[0] for r in df.select(hmac_sha256_hex(key, F.col("m"))).collect()]
        want = [hmac.new(key.encode(), m.encode(), hashlib.sha256).hexdigest() for m in msgs]
        assert got == want


def test_ccavenue_style_decrypt_round_trip(spark):
    plain = "order_id=ORD1&tracking_id=T9&order_status=Success&note=a%2Bb+c"
    key = hashlib.md5(SECRETS.ccavenue.encode()).digest()
    df = spark.createDataFrame([(plain,)], "p string").select(
        F.aes_encrypt(F.col("p"), F.lit(bytearray(key)), F.lit("CBC"), F.lit("PKCS"),
                      F.lit(bytearray(16))).alias("c"))
    # Spark puts the IV first; the gateway sends only the ciphertext as hex.
    hex_text = df.select(F.hex(F.substring("c", 17, 1 << 20)).alias("h")).first()["h"]
    out = spark.createDataFrame([(hex_text,), ("zz",), ("00" * 16,)], "h string").select(
        aes128_cbc_zero_iv_decrypt(F.col("h"), SECRETS.ccavenue).alias("p")).collect()
    assert out[0]["p"] == plain and out[1]["p"] is None and out[2]["p"] is None


def _callback(seq, gateway, payload, in_query=True):
    return event(seq, "payment_callback", body=payload, gateway=gateway if in_query else None)


def _paytm(order, txn, status, tamper=False):
    body = {"ORDERID": order, "TXNID": txn, "STATUS": status, "TXNAMOUNT": "999.00"}
    text = "|".join(body[k] for k in sorted(body)) + "|" + SECRETS.paytm
    body["CHECKSUMHASH"] = hashlib.sha256(text.encode()).hexdigest() + "Z"
    if tamper:
        body["TXNAMOUNT"] = "1.00"
    return body


def _freecash(order, txn, status):
    body = {"order_id": order, "transaction_id": txn, "status": status, "amount": "10.00",
            "gateway": "freecash"}
    text = "&".join(f"{k}={body[k]}" for k in sorted(body))
    body["signature"] = hmac.new(SECRETS.freecash.encode(), text.encode(),
                                 hashlib.sha256).hexdigest()
    return body


def _payu(order, status, extra=None):
    body = {"txnid": order, "mihpayid": "", "bank_ref_num": "B1", "status": status,
            "amount": "999.00", "productinfo": "Plan", "firstname": "A", "email": "a@x.test"}
    fields = [SECRETS.payu_salt, status] + [""] * 10 + [
        body["email"], body["firstname"], body["productinfo"], body["amount"], order,
        SECRETS.payu_key]
    if extra:
        body["additionalCharges"] = extra
        fields = [extra] + fields
    body["hash"] = hashlib.sha512("|".join(fields).encode()).hexdigest()
    return body


def _razorpay(gw_order, pay, good=True):
    sig = hmac.new(SECRETS.razorpay.encode(), f"{gw_order}|{pay}".encode(),
                   hashlib.sha256).hexdigest()
    return {"razorpay_order_id": gw_order, "razorpay_payment_id": pay,
            "razorpay_signature": sig if good else "0" * 64, "gateway": "razorpay"}


def _orders(spark):
    rows = []
    for oid, user, gw, status, plan, credits in [
            ("O1", "u1", "paytm", "pending", "basic", 10),
            ("O2", "u1", "freecash", "pending", None, 25),
            ("O3", "u2", "payu", "failed", "premium", 100),
            ("O4", "u3", "razorpay", "success", "standard", 30),
            ("O5", "u3", "razorpay", "pending", "enterprise", 300)]:
        rows.append({"id": "id" + oid, "user_id": user, "order_id": oid, "gateway": gw,
                     "gateway_order_id": "rz_" + oid if gw == "razorpay" else None,
                     "amount": Decimal("999.00"), "currency": "INR", "status": status,
                     "plan_id": plan, "credits": credits, "created_at": at(0),
                     "updated_at": at(0)})
    return table(spark, "payment_orders", rows)


def _log(spark):
    return events_df(spark, [
        _callback(1, "paytm", _paytm("O1", "T1", "TXN_FAILURE")),
        _callback(2, "paytm", _paytm("O1", "T2", "TXN_SUCCESS", tamper=True)),
        _callback(3, "paytm", _paytm("O1", "T3", "TXN_SUCCESS")),
        _callback(4, "paytm", _paytm("O1", "T4", "TXN_SUCCESS")),
        _callback(5, "freecash", _freecash("O2", "F1", "SUCCESS"), in_query=False),
        _callback(6, "payu", _payu("O3", "success", extra="12.50")),
        _callback(7, "razorpay", _razorpay("rz_O4", "P1")),
        _callback(8, "razorpay", _razorpay("rz_O5", "P2", good=False)),
        _callback(9, "stripe", {"id": "x"}),
        _callback(10, "paytm", _paytm("NOPE", "T9", "TXN_SUCCESS")),
        _callback(11, "payu", {"txnid": "O3"}),
    ])


def test_verify_rules(spark):
    verified, rejects = billing.verify_rows(_log(spark), _orders(spark), SECRETS)
    got = {r["seq"]: (r["order_id"], r["is_success"], r["signature_valid"], r["txn_id"],
                      r["gateway_status"]) for r in verified.collect()}
    assert got[1] == ("O1", False, True, "T1", "TXN_FAILURE")
    assert got[2][1:3] == (False, False)
    assert got[3] == ("O1", True, True, "T3", "TXN_SUCCESS")
    assert got[5] == ("O2", True, True, "F1", "SUCCESS")
    assert got[6] == ("O3", True, True, "B1", "success")   # blank mihpayid falls back
    assert got[7] == ("O4", True, True, "P1", "SUCCESS")   # gateway order id mapped to ours
    assert got[8] == ("O5", False, False, "P2", "FAILED")
    assert got[11] == ("O3", False, False, None, "failed")  # missing status reads 'failed'
    assert [r["seq"] for r in rejects.collect()] == [9]


def test_settlement_sequential_model(spark):
    orders = _orders(spark)
    verified, _ = billing.verify_rows(_log(spark), orders, SECRETS)
    settled, outcomes, rejects = billing.settle(orders, verified)
    got = {r["order_id"]: r for r in settled.collect()}
    # O1: failure, bad success, success (final), later success is a duplicate.
    assert (got["O1"]["status"], got["O1"]["gateway_txn_id"], got["O1"]["newly_settled"],
            got["O1"]["duplicates"]) == ("success", "T3", True, 1)
    assert got["O2"]["status"] == "success" and got["O2"]["newly_settled"]
    assert got["O3"]["status"] == "success"                      # failed can become success
    assert got["O4"]["status"] == "success" and not got["O4"]["newly_settled"]
    assert got["O4"]["duplicates"] == 1                          # already settled before
    assert (got["O5"]["status"], got["O5"]["gateway_status"]) == ("failed", "FAILED")
    assert [r["order_id"] for r in rejects.collect()] == ["NOPE"]
    wallets = {r["user_id"]: r["balance"] for r in billing.wallets_from(settled).collect()}
    assert wallets == {"u1": 10 + 25, "u2": 100}
    subs = {r["user_id"]: r for r in billing.subscriptions_from(settled).collect()}
    assert set(subs) == {"u1", "u2"} and subs["u1"]["plan_id"] == "basic"
    assert subs["u1"]["expires_at"] == at(3 + 30 * 24 * 60)
    # Replaying the log on the settled orders settles and grants nothing new.
    again, _, _ = billing.settle(settled.select(*orders.columns), verified)
    assert again.filter("newly_settled").count() == 0


def test_price_requests(spark):
    rows = [
        event(1, "order_request", "u1", body={"order_id": "A", "gateway": "paytm",
                                              "plan_id": "premium", "credits": "5"}),
        event(2, "order_request", "u1", body={"order_id": "B", "gateway": "payu",
                                              "credits": "25"}),
        event(3, "order_request", "u1", body={"order_id": "C", "gateway": "stripe",
                                              "plan_id": "basic"}),
        event(4, "order_request", "u1", body={"order_id": "D", "gateway": "payu",
                                              "plan_id": "gold", "credits": "5"}),
        event(5, "order_request", "u1", body={"order_id": "E", "gateway": "payu",
                                              "credits": "12abc"}),
        event(6, "order_request", "u1", body={"order_id": "F", "gateway": "payu", "credits": "0"}),
        event(7, "order_request", "u1", body={"order_id": "G", "gateway": "payu"}),
    ]
    orders, rejects = billing.price_requests(events_df(spark, rows))
    got = {r["order_id"]: (r["amount"], r["credits"], r["description"]) for r in orders.collect()}
    assert got == {"A": (Decimal("4999.00"), 100, "Premium Plan"),
                   "B": (Decimal("250.00"), 25, "25 Credits")}
    assert {r["body"]["order_id"]: r["reason"] for r in rejects.collect()} == {
        "C": "bad_gateway", "D": "unknown_plan", "E": "bad_credits", "F": "bad_credits",
        "G": "no_plan_or_credits"}


def test_settlement_laws_on_sample_log(spark, sf001):
    from hirelake.sources.catalog import Catalog
    from hirelake.sources.events import feed
    t = Catalog(spark, sf001)
    verified, unknown_gateway = billing.verify_rows(feed(t, "payment_callback"),
                                                    t.table("payment_orders"))
    settled, outcomes, unknown_order = billing.settle(t.table("payment_orders"), verified)
    health = billing.gateway_health(spark, sf001).collect()
    assert sum(r["callbacks"] for r in health) == verified.count()
    assert sum(r["unknown_order"] for r in health) == unknown_order.count()
    assert sum(r["duplicates"] for r in health) == settled.agg({"duplicates": "sum"}).first()[0]
    assert sum(r["successes"] for r in health) == verified.filter("is_success").count()
    newly = {r["order_id"]: r for r in settled.filter("newly_settled").collect()}
    receipts = billing.payment_receipts(spark, sf001).collect()
    assert sorted(r["order_id"] for r in receipts) == sorted(newly)
    wallets = {r["user_id"]: r["balance"] for r in billing.wallets_from(settled).collect()}
    assert sum(wallets.values()) == sum(
        dict(basic=10, standard=30, premium=100, enterprise=300).get(r["plan_id"])
        or (r["credits"] or 0) for r in newly.values())
    # Settling the settled orders again with the same callbacks grants nothing.
    again, _, _ = billing.settle(settled.select(*t.table("payment_orders").columns), verified)
    assert again.filter("newly_settled").count() == 0


def test_large_credit_counts_do_not_overflow(spark):
    rows = [event(i, "order_request", "u1", body={"order_id": f"L{i}", "gateway": "payu", "credits": n})
            for i, n in enumerate(["300000000", "2147483647", "99999999999"], 1)]
    orders, rejects = billing.price_requests(events_df(spark, rows))
    assert [(r["order_id"], r["amount"]) for r in orders.collect()] == [("L1", Decimal("3000000000.00"))]
    assert {r["reason"] for r in rejects.collect()} == {"bad_credits"}


def test_view_counts_pass_the_int_limit(spark):
    jobs = table(spark, "jobs", [{"id": "j1", "company_id": "c1", "title": "t", "status": "active",
                                  "views": 2**31 - 1, "created_at": at(0), "updated_at": at(0)}])
    views = events_df(spark, [event(1, "job_view", target="j1")])
    assert add_logged_views(jobs, views).first()["views"] == 2**31


def test_payments_are_held_against_their_orders(spark):
    orders = table(spark, "payment_orders", [
        {"id": "2", "order_id": "A", "gateway": "paytm", "amount": Decimal("10.00"), "status": "pending"},
        {"id": "1", "order_id": "A", "gateway": "payu", "amount": Decimal("99.50"), "status": "refunded"},
        {"id": "3", "order_id": "B", "gateway": "razorpay", "amount": Decimal("5.00"), "status": "success"}])
    rows = [(1, "payu", "A", True, {"amount": "99.5"}), (2, "paytm", "A", True, {"TXNAMOUNT": "99.49", "amount": "99.5"}),
            (3, "razorpay", "B", True, {"amount": "1"}), (4, "freecash", "C", True, {"amount": "x"}),
            (5, "freecash", None, True, {}), (6, "payu", "B", False, {"amount": "1"}), (7, "payu", "B", True, {"amount": ""})]
    callbacks = events_df(spark, [event(seq, "payment_callback", body=body) for seq, *_, body in rows])
    verified = spark.createDataFrame([row[:4] for row in rows], "seq long, gateway string, order_id string, is_success boolean")
    got = {r.seq: (r.paid_amount, r.issues) for r in billing.find_payment_issues(verified, callbacks, orders).collect()}
    assert got == {1: (Decimal("99.50"), ["refunded"]), 2: (Decimal("99.49"), ["amount", "gateway", "refunded", "repeat"]),
                   3: (None, []), 4: (None, ["unknown_order"]), 5: (None, ["unknown_order"]), 7: (None, ["gateway", "repeat"])}
