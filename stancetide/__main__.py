"""Run one job from the command line and write its result.

    python -m stancetide contest_leader s3://bucket/tables s3://bucket/out/leaders
    python -m stancetide --list

The session takes its master and settings from the usual Spark configuration
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).

Jobs are the public functions of ``stancetide.plans`` and
``stancetide.streaming.queries`` that take ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect

from stancetide.plans import features, files, messages, pages, ratings, snapshots
from stancetide.session import builder
from stancetide.streaming import queries as streams

MODULES = (messages, files, pages, snapshots, ratings, features, streams)


def jobs() -> dict[str, object]:
    """Every job function by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="stancetide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a job from --list, the tables folder and an output path")
    spark = builder(f"stancetide-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
