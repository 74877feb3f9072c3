"""Run one named job from the command line and store its result as Parquet.

    python -m crossfold list
    python -m crossfold run sheets_to_facts /data/tables /data/out/facts
    python -m crossfold run monthly_volume_by_product_state /data/tables /data/out/monthly --show 20

``/data/tables`` holds the input tables (``sheet_grid``, ``landed_files``, ``block_csvs``,
``facts_history``). Without ``--master`` the session comes from ``spark-submit`` or the
environment; side outputs go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crossfold.plans import queries


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crossfold", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output", help="Parquet folder for the result (replaced)")
    run.add_argument("--master", default=None, help="for example local[8]")
    run.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)

    jobs = available()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}{': ' + doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    builder = SparkSession.builder.appName(f"crossfold-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
