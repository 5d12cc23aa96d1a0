"""Plan shape: no cartesian products or nested-loop joins, Python only where
the code audit needs it, filters pushed into the Parquet scan, pruned reads."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from hirelake.operators import (accounts, candidates, companies, dashboards, insights, integrity,
                                search, views)

READ_SIDE = [companies, search, candidates, dashboards, views, integrity, insights]
NO_PLAN_CHECK = {"job_view_counts"}   # returns its written snapshot


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _queries():
    for module in READ_SIDE:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source"] \
                    and name not in NO_PLAN_CHECK:
                yield name, fn


@pytest.mark.parametrize("name,fn", sorted(_queries()), ids=lambda v: v if isinstance(v, str)
                         else "")
def test_no_cartesian_or_python(spark, sf001, name, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_code_guesses_are_judged_in_the_jvm(spark, sf001):
    """The per-address Python replay is computed (and checkpointed) up front;
    what remains, judging guesses, is a JVM window."""
    from hirelake.sources.catalog import catalog
    from hirelake.sources.events import feed
    plan = _plan(accounts.audit_codes(feed(catalog(spark, sf001), "otp_issued", "otp_attempt")))
    assert "FlatMapGroupsInPandas" not in plan and "Window" in plan


def test_search_pushes_filter_and_prunes(spark, sf001):
    plan = _plan(search.search_jobs(spark, sf001))
    assert "EqualTo(status,active)" in plan
    jobs_scan = [line for line in plan.splitlines()
                 if line.strip().startswith("ReadSchema") and "is_featured" in line]
    assert jobs_scan and "description" not in jobs_scan[0]
    assert "TakeOrderedAndProject" in plan


def test_profile_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboards.candidate_dashboards(spark, sf001))
    profile_reads = [line for line in plan.splitlines()
                     if line.strip().startswith("ReadSchema") and "profile_completion" in line]
    assert profile_reads and all("summary" not in line and "first_name" not in line
                                 for line in profile_reads)
