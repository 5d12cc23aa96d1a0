"""Builders for small event logs and snapshot tables used by the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hirelake.sources import schemas

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def event(seq, kind, actor=None, target=None, body=None, minutes=None, gateway=None,
          sent_minutes=None):
    received = at(seq if minutes is None else minutes)
    sent = None if sent_minutes is None else at(sent_minutes)
    return (seq, received, sent, kind, actor, target, gateway, dict(body or {}))


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ddl("api_events"))


def table(spark, name, rows: list[dict]):
    """A snapshot table with its declared schema; missing columns are NULL."""
    cols = schemas.columns(name)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 schemas.ddl(name))
