"""Run a report from the command line.

    python -m tablecraft list
    python -m tablecraft run busiest_stops --tables /data/tables [--out report_table] [--show 20]

Every ``*_job(spark, folder)`` function of the report modules is available under
its report name. Without ``--out`` the first rows are printed; with it the
report is written as a catalog table of that name.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import (
    audit,
    cleaning,
    comparables,
    epidemic,
    forecast,
    ingest,
    journeys,
    networks,
    panels,
    pricing,
    riders,
    transit,
)
from tablecraft.session import build_session
from tablecraft.sources.tables import write_table
from tablecraft.streaming import jobs as stream_jobs

MODULES = (transit, journeys, riders, epidemic, panels, cleaning, comparables, audit, networks, ingest, forecast, pricing, stream_jobs)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and not name.startswith("_"):
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablecraft")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the report as this catalog table")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        print("\n".join(available))
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'tablecraft list'")
    spark = spark or build_session()
    result = available[args.report](spark, args.tables)
    if args.out:
        written = write_table(result, args.out)
        print(f"{args.out}: {written.count()} rows")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
