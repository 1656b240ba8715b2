"""Command line: run one job, or the whole ELT, with spark-submit or plain python.

    python -m lakeprep list
    python -m lakeprep run top_campaigns --tables s3://lake/shop --out s3://lake/reports/top_campaigns
    python -m lakeprep elt --root s3://lake/shop-elt

``run`` writes the job's result as Parquet to ``--out`` (or shows it when no output is given);
``elt`` lands the origin CSV exports under ``--root``, publishes the trusted wide table and its
reports there. Session settings come from the submitting command (``spark-submit --conf``); see
``lakeprep.session.recommended_conf`` for the ones the jobs are designed for.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from lakeprep import jobs
from lakeprep.plans import elt
from lakeprep.sources.layout import Layout


def available_jobs() -> dict:
    """Every public ``(spark, folder)`` job in :mod:`lakeprep.jobs`."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters) == ["spark", "folder"] and signature.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeprep")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over stored tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    flow = sub.add_parser("elt", help="land, build and report under one root")
    flow.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName("lakeprep").getOrCreate()
    if args.command == "run":
        result = available_jobs()[args.job](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    else:
        elt.run_elt(spark, Layout(args.root)).show(truncate=False)


if __name__ == "__main__":
    main()
