"""Command line: run any job over a folder of extracts.

    python -m basketflow list
    python -m basketflow run <job> <extracts folder> [--out PATH] [--format parquet|csv|json]

With ``spark-submit`` the cluster's master and settings apply; ``--master``
is for local runs.  With ``--out`` the result is written as a new run folder
under that path (printed); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from basketflow.plans import (
    audits, branches, cleaning, customers, dashboard, delivery, forecast, fulfilment, inventory, loading, nightly, quality, regions,
    runs, sales, timeline, warehouse,
)
from basketflow.session import build_session
from basketflow.sources.outputs import CSV_OPTIONS, write_run
from basketflow.streaming import monitor, tracking

MODULES = [audits, branches, cleaning, customers, dashboard, delivery, forecast, fulfilment, inventory, loading, nightly,
           quality, regions, runs, sales, timeline, warehouse, monitor, tracking]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` function of the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder of raw extracts")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.folder)
    if args.out:
        options = CSV_OPTIONS if args.format == "csv" else None
        print(write_run(df, args.out, args.format, options=options))
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
