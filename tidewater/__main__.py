"""Command line: run any job over a folder of tables and write its result.

    python -m tidewater list
    python -m tidewater run windowed_top_levels --tables /data/tables --out /data/out/top
"""

from __future__ import annotations

import argparse
import sys

from tidewater.registry import QUERIES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    QUERIES[args.job](spark, args.tables).write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
