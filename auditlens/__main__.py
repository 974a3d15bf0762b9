"""Run one job from the command line.

    python -m auditlens JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N] [--day yyyy/MM/dd]

``DATA_DIR`` holds the trail tables as Parquet datasets. Without ``--out``
the first rows are shown; with it the whole result is written there. Under
``spark-submit`` the cluster's own session settings apply. The exit status is 1
when a detection of the pack failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from auditlens.plans import jobs
from auditlens.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="auditlens", description="Run an audit-trail job on Spark.")
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the whole result here instead of showing rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--day", default=None, help="yyyy/MM/dd, for jobs that run one day (detect_day)")
    parser.add_argument("--findings", default=None, help="folder for findings files (detect_day, detect_backfill)")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    job = names[args.job]
    extra = {}
    if args.day is not None:
        if "day" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not take --day")
        extra["day"] = args.day
    if args.findings is not None:
        if "findings" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not take --findings")
        extra["findings"] = args.findings
    result = job(spark, args.data_dir, **extra).persist()
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    failed = "status" in result.columns and not result.where("status = 'FAILED'").isEmpty()
    return 1 if failed else 0


def build_session_from_submit():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("auditlens").getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
