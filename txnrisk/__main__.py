"""Run a named job: ``python -m txnrisk <job> <dataset folder> [--show N | --out PATH]``.

Whole runs (those with an ``out`` parameter) write all their tables, reports and models under PATH, others their result.
PATH must be new, so that no earlier output is replaced. With ``spark-submit`` the cluster's master and settings apply; run directly,
a local session on all cores is created.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from txnrisk.plans import jobs
from txnrisk.sources import zones


def available_jobs() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and [p.name for p in inspect.signature(f).parameters.values() if p.default is p.empty] == ["spark", "base"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnrisk", description="Run a card-risk analytics job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("dataset", help="folder holding <table>.parquet datasets")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="new folder for everything that a whole run writes, or for another job's result as Parquet")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"txnrisk-{args.job}")
    if "PYSPARK_GATEWAY_PORT" not in os.environ and not SparkSession.getActiveSession():  # not launched by spark-submit
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.out and zones.exists(spark, args.out):
        parser.error(f"{args.out} exists already")
    job = getattr(jobs, args.job)
    if args.out and "out" in inspect.signature(job).parameters:
        job(spark, args.dataset, out=args.out).show(args.show, truncate=False)
        return
    result = job(spark, args.dataset)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
