"""Command line: run the pipeline or one job.

    python -m spokes run (--landed DIR | --files DIR) --warehouse DIR [--months 202501,202502]
    python -m spokes reports --warehouse DIR --reports DIR --out DIR
    python -m spokes job NAME --landed DIR [--out PATH] [--format parquet|csv]
    python -m spokes jobs

The same module works under ``spark-submit`` (pass this file's path); the
session comes from ``SparkSession.builder.getOrCreate()`` so cluster
settings are taken from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _job_names() -> list[str]:
    from spokes import jobs

    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == "spokes.jobs" and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokes", description="Bike-share trip warehouse on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="ingest, build, check and export")
    origin = run.add_mutually_exclusive_group(required=True)
    origin.add_argument("--landed", help="folder with the tables trip_deliveries and feed_snapshots")
    origin.add_argument("--files", help="folder with delivered ZIP or CSV files and station_information.json")
    run.add_argument("--warehouse", required=True, help="warehouse root (shared storage)")
    run.add_argument("--months", default=None, help="comma-separated YYYYMM (default 202501-202503)")
    own = sub.add_parser("reports", help="run every .sql file of a folder over the published tables")
    own.add_argument("--warehouse", required=True, help="warehouse root of an earlier run")
    own.add_argument("--reports", required=True, help="folder with one query per .sql file")
    own.add_argument("--out", required=True, help="folder for the CSV files")
    job = sub.add_parser("job", help="run one job and write or show its result")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--landed", required=True, help="folder with the landed tables")
    job.add_argument("--out", default=None, help="where to write the result (default: show 20 rows)")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        from spokes import jobs

        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName("spokes").getOrCreate()
    if args.command == "run":
        from spokes.plans import pipeline
        from spokes.sources import files, tables

        if args.files:
            deliveries, feeds = files.delivered_files(spark, args.files)
        else:
            deliveries, feeds = tables.trip_deliveries(spark, args.landed), tables.feed_snapshots(spark, args.landed)
        stages = pipeline.end_to_end(deliveries, feeds, pipeline.Warehouse(args.warehouse), args.months).collect()
        for r in stages:
            print(f"{r['stage_order']} {r['stage_name']:7s} {r['status']}")
        return 0 if all(r["status"] == "succeeded" for r in stages) else 1

    if args.command == "reports":
        from spokes.plans import pipeline
        from spokes.plans.report_files import run_report_files

        stored = pipeline.published(spark, pipeline.Warehouse(args.warehouse))
        reports = run_report_files(spark, stored, args.reports, args.out).collect()
        for r in reports:
            print(f"{r['report_file']} {r['status']} {r['reason'] or ''}".rstrip())
        return 0 if all(r["status"] == "written" for r in reports) else 1

    from spokes import jobs

    df = getattr(jobs, args.name)(spark, args.landed)
    if args.out:
        writer = df.write
        if args.format == "csv":
            writer.options(header="true", escape='"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
