"""Command-line interface. See `python -m farehouse --help`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from farehouse.catalog import QUERIES
from farehouse.functions.file_names import TRIP_FILE_GLOB
from farehouse.models.staging import LATEST_VALID_PICKUP, valid_rows
from farehouse.plans import compaction
from farehouse.plans.loading import backfill_trips
from farehouse.plans.warehouse import (
    MODELS,
    TRIP_TABLES,
    Build,
    BuildOptions,
    build_warehouse,
    open_warehouse,
    read_raw_trips,
)
from farehouse.quality.load_audits import audit_table_completeness
from farehouse.session import get_session
from farehouse.sources.outputs import OutputFolder
from farehouse.sources.stored import StoredTable


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build or incrementally update the warehouse and run data quality checks."""
    options = BuildOptions(
        stamp=args.stamp,
        latest_valid_pickup=args.latest_valid_pickup,
        full_refresh=args.full_refresh,
        gated=args.gated,
        models=args.models,
        current_month=args.current_month,
        check_since=args.check_since,
    )
    return _report_outcome(
        build_warehouse(spark, args.raw, args.warehouse, options, args.file_pattern)
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load past months, taking a snapshot after each, to seed the tier history before the first build."""
    warehouse = open_warehouse(spark, args.raw, args.warehouse)
    raw_trips = read_raw_trips(spark, args.raw, args.file_pattern)
    history = warehouse.replay(
        raw_trips, args.through, args.latest_valid_pickup, args.current_month
    )
    print(f"{history.count()} tier versions recorded")
    return 0


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data quality checks on an existing warehouse without modifying it."""
    warehouse = open_warehouse(spark, args.raw, args.warehouse)
    return _report_outcome(
        Build(
            warehouse,
            warehouse.check(args.models, args.latest_valid_pickup, args.check_since),
        )
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report months in which valid raw trips are missing from the staging table."""
    valid_trips = valid_rows(
        read_raw_trips(spark, args.raw, args.file_pattern), args.latest_valid_pickup
    )
    audit_df = audit_table_completeness(
        valid_trips, open_warehouse(spark, args.raw, args.warehouse).read("stg_trips")
    )
    incomplete_months = audit_df.filter("missing_trips > 0").orderBy("month").collect()
    for row in incomplete_months:
        print(
            f"{row.month:%Y-%m}: {row.missing_trips} of {row.expected_trips} trips are missing"
        )
    return int(bool(incomplete_months))


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill missing trips into the staging table. The next build propagates them to the marts."""
    table = open_warehouse(spark, args.raw, args.warehouse).table("stg_trips")
    added_trips = backfill_trips(
        read_raw_trips(spark, args.raw, args.file_pattern),
        table,
        args.latest_valid_pickup,
    )
    print(f"{added_trips.count()} trips added")
    return 0


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact small files in the warehouse's trip tables."""
    for name in TRIP_TABLES:
        table = StoredTable(
            spark, f"{args.warehouse}/{name}", by_month_of="pickup_datetime"
        )
        for row in (
            compaction.compact(table, args.target_bytes)
            .filter("files_after < files_before")
            .collect()
        ):
            print(
                f"{name} {row.month:%Y-%m}: {row.files_before} files merged into {row.files_after}"
            )
    return 0


def unused(spark: SparkSession, args: argparse.Namespace) -> int:
    """List hidden directories of superseded files under a warehouse, export or stream path, for a retention job."""
    root = OutputFolder(spark, args.folder)
    for path in (
        root.path,
        *(
            f"{root.path}/{name}"
            for name in root.files.children(root.path)
            if name[0] not in "_."
        ),
    ):
        for folder in OutputFolder(spark, path).unused():
            print(folder)
    return 0


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a predefined query against a directory of source tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return 0


def _report_outcome(result: Build) -> int:
    for model in (
        model for model in MODELS if model in result.verdicts or model in result.skipped
    ):
        print(f"{result.status(model):8}{model}")
        for check_result in result.verdicts.get(model, []):
            if check_result.failures:
                print(
                    f"{'':10}{check_result.status}: {check_result.test}({check_result.column_name}) failed {check_result.failures} times"
                )
    return int(result.failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="A trip and zone-demand warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (build, replay, check, reconcile, backfill, compact, unused, query):
        command_parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        command_parsers[command].set_defaults(run=command)

    for command in (build, replay, check, reconcile, backfill):
        add_arg = command_parsers[command].add_argument
        add_arg("--raw", required=True, help="folder of trip files and the zone CSV")
        add_arg("--warehouse", required=True, help="folder of the warehouse's tables")
        add_arg(
            "--latest-valid-pickup",
            type=datetime.fromisoformat,
            default=LATEST_VALID_PICKUP,
            metavar="TIME",
        )
        if command in (build, check):
            add_arg(
                "--models",
                nargs="+",
                choices=MODELS,
                default=MODELS,
                metavar="MODEL",
                help="only these models",
            )
            add_arg(
                "--check-since",
                type=datetime.fromisoformat,
                metavar="TIME",
                help="skip the trips of earlier months",
            )
        if command is not check:
            add_arg(
                "--file-pattern",
                default=TRIP_FILE_GLOB,
                help="base names of the trip files (default: %(default)s)",
            )
        if command in (build, replay):
            add_arg(
                "--current-month",
                choices=("busiest", "latest"),
                help="the month that the history follows from now on",
            )

    add_arg = command_parsers[build].add_argument
    add_arg(
        "--stamp",
        type=datetime.fromisoformat,
        required=True,
        metavar="TIME",
        help="when new tier versions begin",
    )
    add_arg(
        "--full-refresh",
        action="store_true",
        help="reload all files, keeping the tier history",
    )
    add_arg(
        "--gated",
        action="store_true",
        help="skip whatever depends on a model that fails a check",
    )

    command_parsers[replay].add_argument(
        "--through", metavar="YYYY-MM", help="the last month to replay"
    )

    add_arg = command_parsers[compact].add_argument
    add_arg("--warehouse", required=True, help="folder of the warehouse's tables")
    add_arg(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size of file to aim at",
    )

    command_parsers[unused].add_argument("folder")

    add_arg = command_parsers[query].add_argument
    add_arg("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s")
    add_arg("--data", required=True, help="folder of source tables")
    add_arg(
        "--output",
        help="new folder to write the result to as Parquet; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if it found data errors."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.ERROR)
    return args.run(get_session(), args)


if __name__ == "__main__":
    sys.exit(main())
