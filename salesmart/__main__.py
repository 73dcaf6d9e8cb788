"""Command line for the scheduled jobs.

    python -m salesmart dimensions --products DIR --regions DIR --store DIR
    python -m salesmart backfill  --tables DIR --store DIR
    python -m salesmart load      --lake DIR --store DIR --run-period 201903 [--run-period ...]
    python -m salesmart land      --source DIR --lake DIR --feed erp|market
    python -m salesmart repair    --tables DIR --store DIR --year 2019 [--year ...]
    python -m salesmart stream    --erp DIR --market DIR --store DIR --checkpoint DIR
    python -m salesmart query     NAME --tables DIR --out DIR
    python -m salesmart query     REPORT --store DIR --out DIR

``--tables`` is a folder of the parquet tables (erp_feed, market_feed,
product_extract, region_extract, landed_files). ``query`` writes any named
query of ``salesmart.plans.queries`` as parquet; with ``--store`` a report reads
the fact table that loads keep there. ``dimensions`` takes folders of headerless
CSV extracts and readies a new store for ``load`` and ``stream``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import jobs, queries
from salesmart.plans.settings import Settings
from salesmart.sources import tables
from salesmart.sources.lake import read_csv_tree
from salesmart.sources.schemas import (
    ERP_EXPORT_SCHEMA,
    MARKET_EXPORT_SCHEMA,
    PRODUCT_EXTRACT_SCHEMA,
    REGION_EXTRACT_SCHEMA,
)
from salesmart.streaming.landing import Landing, keep_fact_current


def named_queries() -> dict:
    """The public functions of ``salesmart.plans.queries`` taking (spark, tables folder)."""
    found = {}
    for name, fn in vars(queries).items():
        if (inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
                and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)):
            found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("--in-house", default=Settings.in_house)
    parser.add_argument("--first-year", type=int, default=Settings.first_year)
    parser.add_argument("--last-year", type=int, default=Settings.last_year)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("dimensions")
    p.add_argument("--products", required=True)
    p.add_argument("--regions", required=True)
    p.add_argument("--store", required=True)
    p = sub.add_parser("backfill")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--quarantine", action="store_true")
    p = sub.add_parser("load")
    p.add_argument("--lake", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--run-period", action="append", required=True)
    p.add_argument("--quarantine", action="store_true")
    p = sub.add_parser("land")
    p.add_argument("--source", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--feed", choices=("erp", "market"), required=True)
    p.add_argument("--prefix", default="erpsales")
    p = sub.add_parser("repair")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--year", type=int, action="append", required=True)
    p = sub.add_parser("stream")
    p.add_argument("--erp", required=True)
    p.add_argument("--market", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=1000)
    p = sub.add_parser("query")
    p.add_argument("name")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--store")
    p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    settings = Settings(args.in_house, args.first_year, args.last_year)
    spark = SparkSession.builder.appName(f"salesmart-{args.command}").getOrCreate()
    if args.command == "dimensions":
        extract = lambda path, schema: read_csv_tree(spark, path, schema, header=False, with_source_file=False)
        jobs.build_dimensions(spark, extract(args.products, PRODUCT_EXTRACT_SCHEMA),
                              extract(args.regions, REGION_EXTRACT_SCHEMA), args.store, settings)
    elif args.command == "backfill":
        jobs.backfill(spark, tables.erp_feed(spark, args.tables, with_files=args.quarantine),
                      tables.market_feed(spark, args.tables, with_files=False),
                      tables.product_extract(spark, args.tables), tables.region_extract(spark, args.tables),
                      args.store, settings, quarantine=args.quarantine)
    elif args.command == "load":
        jobs.load_months(spark, args.run_period, args.lake, args.store, settings,
                         quarantine=args.quarantine)
    elif args.command == "land":
        schema = ERP_EXPORT_SCHEMA if args.feed == "erp" else MARKET_EXPORT_SCHEMA
        jobs.land_feed(spark, args.source, f"{args.lake.rstrip('/')}/{args.feed}", schema,
                       header=args.feed == "market", prefix=args.prefix if args.feed == "erp" else None)
    elif args.command == "repair":
        jobs.repair_years(spark, tables.erp_feed(spark, args.tables, with_files=False),
                          tables.market_feed(spark, args.tables, with_files=False), args.store, args.year,
                          settings)
    elif args.command == "stream":
        landing = Landing(args.erp, args.market, max_files_per_trigger=args.max_files_per_trigger)
        keep_fact_current(spark, landing, args.store, args.checkpoint, settings)
    elif args.command == "query":
        known = queries.STORE_REPORTS if args.store else named_queries()
        if args.name not in known:
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        result = (queries.stored_report(spark, args.store, args.name, settings) if args.store
                  else known[args.name](spark, args.tables))
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
