"""Command line: run the delivery pipeline or write any report.

    python -m racelake load --source DELIVERIES --lake LAKE [--date YYYY-MM-DD | --all]
    python -m racelake report NAME --source DELIVERIES_OR_LAKE --out FOLDER [--format parquet|csv]
    python -m racelake list

``load`` runs one delivery date (default: the latest) or catches up on every
date into the lake's processed and presentation tables, and prints the batch
audit. ``report`` runs one named job over the deliveries, or over the tables of
a loaded lake, and writes its rows.
Under ``spark-submit`` the cluster's session settings apply; set
``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from racelake.plans import (
    approx,
    careers,
    dominance,
    graphs,
    laps,
    model,
    models,
    pipeline,
    pits,
    profiles,
    quality,
    qualifying,
    seasons,
)
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake
from racelake.sources.stored import register_tables

REPORT_MODULES = (
    model, dominance, careers, seasons, laps, pits, qualifying, quality, approx, graphs, models, profiles, pipeline,
)


def report_jobs() -> dict:
    """Every ``run_<name>(spark, source)`` job of the report modules, by name."""
    jobs = {}
    for module in REPORT_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                jobs[attr[len("run_"):]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="racelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load deliveries into a lake")
    load.add_argument("--source", required=True)
    load.add_argument("--lake", required=True)
    load.add_argument("--layout", choices=["tables", "raw"], help="told from the files by default")
    load.add_argument("--date")
    load.add_argument("--all", action="store_true")
    load.add_argument("--data-source", default="archive")
    load.add_argument("--database", help="name the loaded tables database.table in the session's catalog")
    report = sub.add_parser("report", help="write one report")
    report.add_argument("name")
    report.add_argument("--source", "--lake", required=True, help="a folder of deliveries or a loaded lake")
    report.add_argument("--out", required=True)
    report.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    sub.add_parser("list", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_jobs())))
        return 0

    spark = SparkSession.builder.appName(f"racelake-{args.command}").getOrCreate()
    if args.command == "load":
        deliveries = Deliveries(spark, args.source, args.layout)
        lake = Lake(args.lake)
        if args.all:
            pipeline.load_all_deliveries(spark, deliveries, lake, args.data_source)
            print(f"caught up {len(deliveries.batch_dates())} deliveries into {args.lake}")
        else:
            date = args.date or deliveries.batch_dates()[-1]
            audit = pipeline.load_delivery_batch(spark, deliveries, lake, date, args.data_source)
            for row in audit.orderBy("race_id").toLocalIterator():
                print(*row, sep="\t")
        if args.database:
            register_tables(spark, lake, args.database)
        return 0

    jobs = report_jobs()
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see 'racelake list'")
    rows = jobs[args.name](spark, args.source)
    writer = rows.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
