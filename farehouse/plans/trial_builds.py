"""End-to-end warehouse builds over the source tables in a data folder, each returning a short summary.

Builds run in a new scratch folder, to preview their effect before running against a live warehouse.
The source table contains only trip records, so all of its files are loaded regardless of base name.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from farehouse.functions.amounts import sum_amount
from farehouse.functions.file_names import file_month_text
from farehouse.models.trips import pickup_month
from farehouse.plans.revisions import merge_revisions, valid_revisions
from farehouse.plans.warehouse import (
    MODELS,
    TABLES,
    VIEWS,
    ZONE_FILE,
    Build,
    BuildOptions,
    Warehouse,
    build_warehouse,
    replay_warehouse,
)
from farehouse.quality.checks import build_check_report
from farehouse.scratch import materialized, create_scratch_folder, temporary_folder
from farehouse.session import map_concurrently, run_concurrently
from farehouse.sources import tables
from farehouse.sources.csv_files import write_csv
from farehouse.sources.deliveries import FileDeliverySimulator
from farehouse.sources.landing import (
    MATCH_ALL_PATTERN,
    LandingFolder,
    make_start_month_filter,
)
from farehouse.sources.literals import create_dataframe

YEAR_END_OPTIONS = BuildOptions(stamp=datetime(2025, 1, 1))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse from trip files and the zone CSV, and return row and trip counts per model."""
    simulator = _prepare_raw_files(spark, data_dir)
    simulator.deliver()
    warehouse = build_warehouse(
        spark,
        simulator.landing.path,
        create_scratch_folder(spark),
        YEAR_END_OPTIONS,
        MATCH_ALL_PATTERN,
    ).warehouse

    def summarize_model(model: str) -> tuple:
        df = warehouse.read(model)
        count_exprs = {
            "trip_id": "count(*)",
            "trip_count": "coalesce(sum(trip_count), 0)",
        }
        trip_count_expr = next(
            (expr for column, expr in count_exprs.items() if column in df.columns),
            "NULL",
        )
        return (
            model,
            "view" if model in VIEWS else "table",
            *df.selectExpr("count(*)", trip_count_expr).first(),
        )

    schema = "model string, kind string, row_count bigint, trips bigint"
    return create_dataframe(
        spark, map_concurrently(spark, summarize_model, MODELS), schema
    )


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from files through January 2024, then from all files, and count the unchanged rows per table."""
    simulator = _prepare_raw_files(spark, data_dir)
    folders = simulator.landing.path, create_scratch_folder(spark)
    is_after_cutoff = make_start_month_filter("2024-02")
    simulator.deliver(
        [name for name in simulator.waiting() if not is_after_cutoff(name)]
    )
    initial = build_warehouse(
        spark, *folders, BuildOptions(stamp=datetime(2024, 2, 1)), MATCH_ALL_PATTERN
    ).warehouse
    snapshots = map_concurrently(
        spark,
        lambda model: materialized(_with_short_ids(initial.table(model).read())),
        TABLES,
    )
    baselines = {
        model: (df, initial.table(model).months())
        for model, df in zip(TABLES, snapshots, strict=True)
    }
    simulator.deliver()
    updated = build_warehouse(
        spark, *folders, YEAR_END_OPTIONS, MATCH_ALL_PATTERN
    ).warehouse

    def compare_to_baseline(model: str) -> tuple:
        (before_df, months), table = baselines[model], updated.table(model)
        unchanged_df = before_df.intersectAll(
            _with_short_ids(table.read(months or None))
        )
        return model, before_df.count(), table.read().count(), unchanged_df.count()

    schema = "model string, rows_before bigint, rows_after bigint, rows_kept bigint"
    return create_dataframe(
        spark, map_concurrently(spark, compare_to_baseline, TABLES), schema
    )


def replay_then_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay monthly loads through June 2024, run a regular build, and return the tier history."""
    simulator = _prepare_raw_files(spark, data_dir)
    simulator.deliver()
    folders = simulator.landing.path, create_scratch_folder(spark)
    replay_warehouse(spark, *folders, "2024-06", MATCH_ALL_PATTERN)
    return build_warehouse(
        spark, *folders, YEAR_END_OPTIONS, MATCH_ALL_PATTERN
    ).warehouse.read("zone_demand_tier_snapshot")


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from files through June 2024, then from all files, skipping models downstream of a failed check."""
    raw_df = tables.trip_records(spark, data_dir)
    runs = (
        (raw_df.filter(file_month_text("filename") <= "2024-06"), datetime(2024, 7, 1)),
        (raw_df, YEAR_END_OPTIONS.stamp),
    )
    results = []
    with temporary_folder(spark) as folder:
        for build_no, (input_df, snapshot_time) in enumerate(runs, start=1):
            build = Warehouse(folder, tables.zone_lookup(spark, data_dir)).build(
                input_df, BuildOptions(snapshot_time, gated=True)
            )
            results += [
                (build_no, *result)
                for result in map_concurrently(
                    spark, partial(_get_model_result, build), MODELS
                )
            ]
    schema = "build_no int, model string, status string, failed_checks bigint, stored_rows bigint"
    return create_dataframe(spark, results, schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, and report the failure count and status of each data quality check."""
    with temporary_folder(spark) as folder:
        warehouse = Warehouse(folder, tables.zone_lookup(spark, data_dir))
        warehouse.update(tables.trip_records(spark, data_dir), YEAR_END_OPTIONS)
        return build_check_report(spark, warehouse.check())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a revised staging table with the pickup cutoff one month later, and report changes by month."""
    raw_df = tables.trip_records(spark, data_dir)
    warehouse = Warehouse(
        create_scratch_folder(spark), tables.zone_lookup(spark, data_dir)
    )
    warehouse.update(
        raw_df,
        replace(YEAR_END_OPTIONS, models=["stg_trips", "zone_demand_tier_snapshot"]),
    )
    merge_revisions(
        valid_revisions(tables.trip_revisions(spark, data_dir)),
        warehouse.table("stg_trips"),
    )
    before_df = materialized(warehouse.read("stg_trips").select(*_month_and_trip()))

    cutoff = datetime(2025, 2, 1)
    warehouse.update(
        raw_df,
        BuildOptions(
            cutoff, latest_valid_pickup=cutoff, full_refresh=True, models=["stg_trips"]
        ),
    )
    return _compare_by_month(before_df, warehouse.read("stg_trips"))


def _get_model_result(build: Build, model: str) -> tuple:
    """Return a model's name, status, failed check count and stored row count."""
    check_results = build.verdicts.get(model)
    table = build.warehouse.table(model)
    failed_checks = (
        None
        if check_results is None
        else sum(result.failures > 0 for result in check_results)
    )
    return (
        model,
        build.status(model),
        failed_checks,
        table.read().count() if table.exists() else None,
    )


def _with_short_ids(df: DataFrame) -> DataFrame:
    """Convert `trip_id`, if present, from hex to binary to halve its size."""
    return df.withColumn("trip_id", unhex("trip_id")) if "trip_id" in df.columns else df


def _month_and_trip() -> tuple[Column, Column]:
    """Return columns for the pickup month and the trip ID, converted to binary to halve its size."""
    return pickup_month().alias("month"), F.expr("unhex(trip_id) AS trip")


def _compare_by_month(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count total, removed and added trips per month between two versions of a staging table.

    `before_df` holds the `_month_and_trip` columns of the earlier version.
    """
    combined_df = before_df.selectExpr("*", "true AS was").unionByName(
        after_df.select(*_month_and_trip(), F.expr("true AS remains"), "total_amount"),
        allowMissingColumns=True,
    )
    return (
        combined_df.groupBy("month", "trip")
        .agg(*(F.max(name).alias(name) for name in ("was", "remains", "total_amount")))
        .groupBy("month")
        .agg(
            F.expr("count(was) AS trips_before"),
            F.expr("count(remains) AS trips_after"),
            F.expr("count_if(remains IS NULL) AS trips_removed"),
            F.expr("count_if(was IS NULL) AS trips_added"),
            sum_amount("total_amount").alias("revenue_after"),
        )
    )


def _prepare_raw_files(spark: SparkSession, data_dir: str) -> FileDeliverySimulator:
    """Write the zone CSV to a new landing folder, and return a simulator with the trip files pending delivery."""
    scratch_folder = create_scratch_folder(spark)
    landing = LandingFolder(spark, f"{scratch_folder}/raw")
    simulator, _ = run_concurrently(
        spark,
        lambda: FileDeliverySimulator(
            tables.trip_records(spark, data_dir), f"{scratch_folder}/held", landing
        ),
        lambda: write_csv(
            tables.zone_lookup(spark, data_dir).write, f"{landing.path}/{ZONE_FILE}"
        ),
    )
    return simulator
