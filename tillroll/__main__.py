"""Command line: run one job over a data folder.

    python -m tillroll list
    python -m tillroll run rfm_segments /data/shop --out /data/out/rfm_segments [--format csv] [--show 20]

``run`` builds a session with the recommended settings, runs the job and
either writes its result (Parquet by default) or prints the first rows.
Submit it with ``spark-submit`` on a cluster; the session then takes the
cluster's settings, including ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["ledger", "portfolio", "customers", "cohorts", "weblog", "ltv", "discounts", "timeseries",
                "comparisons", "kpis", "summaries", "streams", "appends", "merchandising", "intake", "journeys",
                "profiles", "propensity", "demand"]


def jobs() -> dict:
    """Job name -> function of (spark, data_dir), over all plan modules."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tillroll.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not attr.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job}; see 'python -m tillroll list'")

    from tillroll.session import build_session, checkpoint_dir

    spark = build_session()
    checkpoint_dir(spark)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
