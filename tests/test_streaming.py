"""Streams over a log that arrives in several files equal the batch jobs, also
when the stream is stopped and restarted from its checkpoint.  All rows are
made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta
from decimal import Decimal


from hirelake.operators import billing
from hirelake.sources.catalog import Catalog
from hirelake.streaming import intake, job_views, settlement
from hirelake.streaming.common import run_to_end
from tests.events import at, event, events_df, table
from tests.test_billing import SECRETS, _callback, _orders, _paytm


def _write_parts(spark, folder, parts, start=0):
    for i, rows in enumerate(parts, start):
        events_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _jobs(spark):
    return table(spark, "jobs", [
        {"id": j, "company_id": "c1", "title": j, "status": s, "created_at": at(0),
         "updated_at": at(0)} for j, s in [("j1", "active"), ("j2", "active"), ("j3", "closed")]])


def test_job_view_stream_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = os.path.join(base, "log")
    views = [event(i, "job_view", None if i % 3 else f"u{i}", f"j{1 + i % 3}",
                   sent_minutes=i - 600 if i % 4 == 0 else None) for i in range(1, 40)]
    t = Catalog(spark, None, {"jobs": _jobs(spark)})
    out = os.path.join(base, "out")
    # First arrival, then stop; the second arrival repeats a delivery of the first.
    _write_parts(spark, log, [views[:20]])
    run_to_end(job_views.start_job_view_counts(spark, t, out, events_path=log + "/*"))
    _write_parts(spark, log, [views[20:] + [views[3]]], start=1)
    run_to_end(job_views.start_job_view_counts(spark, t, out, events_path=log + "/*"))
    got = {r["job_id"]: r["views"] for r in job_views.current_view_counts(spark, out).collect()}
    want = {}
    for seq, _, _, _, _, job, _, _ in views:
        if job in ("j1", "j2"):
            want[job] = want.get(job, 0) + 1
    assert got == want


def test_event_intake_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = os.path.join(base, "log")
    rows = [event(i, "job_view" if i % 2 else "signup", target="j1", sent_minutes=i - 120)
            for i in range(1, 30)]
    _write_parts(spark, log, [rows[:10], rows[10:] + rows[:3]])
    out = os.path.join(base, "out")
    q = intake.start_event_intake(spark, Catalog(spark, None, {}), out, events_path=log + "/*",
                                  max_files_per_trigger=1)
    run_to_end(q)
    stats = {r["kind"]: r for r in intake.kind_stats(intake.feeds(spark, out)).collect()}
    assert stats["job_view"]["events"] == 15 and stats["signup"]["events"] == 14
    assert stats["job_view"]["late"] == 15 and stats["job_view"]["no_sent_at"] == 0


def test_settlement_stream_equals_batch_and_credits_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = os.path.join(base, "log")
    first = [_callback(1, "paytm", _paytm("O1", "T1", "TXN_FAILURE")),
             _callback(2, "paytm", _paytm("O1", "T2", "TXN_SUCCESS"))]
    second = [_callback(3, "paytm", _paytm("O1", "T3", "TXN_SUCCESS")),   # late duplicate
              _callback(4, "paytm", _paytm("O5", "T4", "TXN_FAILURE")),
              first[1]]                                                   # repeated delivery
    users = table(spark, "users", [{"id": "u1", "email": "u1@x.test", "role": "candidate",
                                    "status": "active", "email_verified": True,
                                    "phone_verified": False, "created_at": at(0),
                                    "updated_at": at(0)}])
    profiles = table(spark, "user_profiles", [])
    t = Catalog(spark, None, {"payment_orders": _orders(spark), "users": users,
                              "user_profiles": profiles})
    _write_parts(spark, log, [first])
    out = os.path.join(base, "out")
    run_to_end(settlement.start_settlement(spark, t, out, SECRETS, events_path=log + "/*"))
    _write_parts(spark, log, [second], start=1)
    run_to_end(settlement.start_settlement(spark, t, out, SECRETS, events_path=log + "/*",
                                           compact_every=1))
    assert settlement.latest_compaction(spark, out) is not None
    streamed = {r["order_id"]: (r["status"], r["gateway_txn_id"], r["newly_settled"])
                for r in settlement.order_state(spark, t, out).collect()}
    verified, _ = billing.verify_rows(events_df(spark, first + second[:2]), _orders(spark),
                                      SECRETS)
    batch, _, _ = billing.settle(_orders(spark), verified)
    want = {r["order_id"]: (r["status"], r["gateway_txn_id"], r["newly_settled"])
            for r in batch.collect()}
    assert streamed == want
    batches = settlement.committed_batches(spark, out)
    assert len(batches) >= 2       # empty micro-batches commit nothing
    wallets = settlement.wallet_state(spark, out)
    assert {r["user_id"]: r["balance"] for r in wallets.collect()} == {"u1": 10}
    receipts = spark.read.parquet(*[f"{out}/batches/{b}/receipts" for b in batches])
    assert [r["amount"] for r in receipts.collect()] == [Decimal("999.00")]
    subs = settlement.subscription_state(spark, out)
    assert [(r["user_id"], r["plan_id"]) for r in subs.collect()] == [("u1", "basic")]
    # A batch rewrites only the orders its callbacks name (O1 and O5 here).
    for b in batches:
        assert spark.read.parquet(f"{out}/batches/{b}/order_changes").count() <= 2
    # Compaction folds the history into one snapshot without changing any state.
    before = (settlement.order_state(spark, t, out).collect(),
              settlement.wallet_state(spark, out).collect(),
              settlement.subscription_state(spark, out).select("user_id", "plan_id").collect())
    assert settlement.compact_settlement(spark, t, out) == batches[-1]
    after = (settlement.order_state(spark, t, out).collect(),
             settlement.wallet_state(spark, out).collect(),
             settlement.subscription_state(spark, out).select("user_id", "plan_id").collect())
    assert [sorted(x) for x in before] == [sorted(x) for x in after]


def test_event_intake_stream_restart_drops_late_copies(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = os.path.join(base, "log")
    rows = [event(i, "job_view" if i % 3 else "job_save", target="j1", sent_minutes=i - 90)
            for i in range(1, 25)]
    out = os.path.join(base, "out")
    t = Catalog(spark, None, {})
    _write_parts(spark, log, [rows[:12]])
    run_to_end(intake.start_event_intake(spark, t, out, events_path=log + "/*"))
    # After the restart, new events arrive together with copies of old ones.
    _write_parts(spark, log, [rows[12:] + rows[:4]], start=1)
    run_to_end(intake.start_event_intake(spark, t, out, events_path=log + "/*"))
    feed = intake.feeds(spark, out)
    assert feed.count() == len(rows) == feed.select("seq").distinct().count()
    stats = {r["kind"]: r["events"] for r in intake.kind_stats(feed).collect()}
    assert stats == {"job_view": 16, "job_save": 8}


def _days_later(rows, days):
    """The same made-up events, received ``days`` later."""
    return [(*r[:1], r[1] + timedelta(days=days), *r[2:]) for r in rows]


def test_streams_count_events_that_arrive_weeks_late(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = os.path.join(base, "log")
    views = [event(i, "job_view", target="j1") for i in range(1, 9)]
    new = _days_later(views[3:], 40)
    t = Catalog(spark, None, {"jobs": _jobs(spark)})
    counts, feed = os.path.join(base, "counts"), os.path.join(base, "feed")
    # The old events come after the new ones, in a later run.
    for start, rows in enumerate([new, views[:3] + new[:2]]):
        _write_parts(spark, log, [rows], start=start)
        run_to_end(job_views.start_job_view_counts(spark, t, counts, events_path=log + "/*"))
        run_to_end(intake.start_event_intake(spark, t, feed, events_path=log + "/*"))
    assert [r["views"] for r in job_views.current_view_counts(spark, counts).collect()] == [8]
    assert intake.feeds(spark, feed).count() == 8


def test_settlement_does_not_depend_on_arrival_order(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, out = os.path.join(base, "log"), os.path.join(base, "out")
    calls = [_callback(3, "paytm", _paytm("O1", "T3", "TXN_SUCCESS")),
             _callback(4, "paytm", _paytm("O5", "T4", "TXN_FAILURE")),
             _callback(5, "paytm", _paytm("O1", "T5", "TXN_SUCCESS")),
             _callback(6, "paytm", _paytm("O5", "T6", "TXN_FAILURE"))]
    users = table(spark, "users", [{"id": "u1", "email": "u1@x.test", "role": "candidate",
                                    "status": "active", "email_verified": True,
                                    "phone_verified": False, "created_at": at(0),
                                    "updated_at": at(0)}])
    t = Catalog(spark, None, {"payment_orders": _orders(spark), "users": users,
                              "user_profiles": table(spark, "user_profiles", [])})
    for start, rows in enumerate([calls[2:], calls[:2]]):
        _write_parts(spark, log, [rows], start=start)
        run_to_end(settlement.start_settlement(spark, t, out, SECRETS, events_path=log + "/*",
                                               compact_every=1))
    verified, _ = billing.verify_rows(events_df(spark, calls), _orders(spark), SECRETS)
    batch, _, _ = billing.settle(_orders(spark), verified)
    fields = ["order_id", "status", "gateway_txn_id", "newly_settled"]
    assert sorted(settlement.order_state(spark, t, out).select(*fields).collect()) == sorted(
        batch.select(*fields).collect())
    assert [r["balance"] for r in settlement.wallet_state(spark, out).collect()] == [10]
    started = billing.subscriptions_from(batch).select("user_id", "order_id", "started_at").collect()
    assert settlement.subscription_state(spark, out).select(
        "user_id", "order_id", "started_at").collect() == started
