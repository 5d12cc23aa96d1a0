"""Run one job over a folder of tables and export its result.

    python -m hirelake top_rated_companies /data/jobboard --out /shared/top --format json
    python -m hirelake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelake.operators import (account_data, accounts, backfill, billing, candidates, changes, companies,
                                dashboards, insights, integrity, matching, salaries, search, sections, views)
from hirelake.plans import account_changes, intake, replay, settlement
from hirelake.session import build_session
from hirelake.sources import snapshots
from hirelake.sources.snapshots import export_results
from hirelake.streaming import intake as stream_intake
from hirelake.streaming import job_views as stream_views
from hirelake.streaming import settlement as stream_settle

MODULES = [account_data, account_changes, accounts, backfill, billing, candidates, changes, companies, dashboards, insights,
           integrity, matching, salaries, search, sections, views, intake, replay, settlement, snapshots, stream_intake,
           stream_views, stream_settle]


def jobs() -> dict:
    """Every public job taking ``(spark, source, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source"] \
                    and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hirelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", default="json", choices=["json", "parquet"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.source or not args.out:
        parser.error("give a known job, a source folder and --out")
    session = spark or build_session(args.master)
    export_results(registry[args.job](session, args.source), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
