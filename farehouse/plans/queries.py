"""End-to-end loads, merges and exports over the source tables in a data folder.

Each query runs in a new scratch folder and returns its output, so live warehouses are never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farehouse.functions.amounts import sum_amount
from farehouse.functions.clock import wall_clock
from farehouse.functions.file_names import file_month
from farehouse.models import arrivals, inputs, staging
from farehouse.models.demand import get_current_demand, monthly_demand
from farehouse.operators.columns import null_non_finite
from farehouse.plans import exports, loading
from farehouse.plans.drops import RUN_LOG_SCHEMA, ResumableLoad, load_file_batch
from farehouse.plans.warehouse import Warehouse
from farehouse.scratch import create_scratch_folder
from farehouse.sources import schemas, tables
from farehouse.sources.deliveries import write_landing_files, get_file_batches, replayed
from farehouse.sources.landing import make_glob_filter
from farehouse.sources.literals import create_dataframe
from farehouse.sources.stored import create_scratch_table

SNAPSHOT_STAMPS = (datetime(2024, 3, 1), datetime(2024, 7, 1), datetime(2025, 1, 1))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file batch as it arrives, appending only valid trips after the pickup watermark."""
    raw_df = tables.trip_records(spark, data_dir)
    table = create_scratch_table(spark, by_month_of="pickup_datetime")
    with replayed(raw_df) as simulator:
        for batch in simulator.drop_by_drop(tables.trip_files(spark, data_dir)):
            load_file_batch(simulator.landing, batch, table)
    return table.read_or_empty(
        staging.stage_trips(raw_df).withColumn("loaded_at", wall_clock(None)).schema
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between committing and logging the middle batch, resume, and return the run log."""
    batches = get_file_batches(tables.trip_files(spark, data_dir))
    if not batches:
        return create_dataframe(spark, [], RUN_LOG_SCHEMA)
    table = create_scratch_table(spark, by_month_of="pickup_datetime")
    run_log = create_scratch_table(spark)
    middle_index = (len(batches) - 1) // 2
    with replayed(tables.trip_records(spark, data_dir)) as simulator:
        simulator.deliver()
        ResumableLoad(simulator.landing, table, run_log).run(batches[:middle_index])
        load_file_batch(simulator.landing, batches[middle_index], table)
        ResumableLoad(simulator.landing, table, run_log).run(batches)
    return run_log.read()


def backfill_missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the late-arriving trips and months skipped by the incremental load, and return the added rows."""
    raw_df = tables.trip_records(spark, data_dir)
    table = create_scratch_table(spark, by_month_of="pickup_datetime")
    table.replace(
        arrivals.replay_incremental_loads(
            staging.valid_rows(raw_df), tables.trip_files(spark, data_dir)
        )
    )
    return loading.backfill_trips(raw_df, table).drop("loaded_at")


def sync_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current trips into a table with the legacy archive schema, evolving the schema to match."""
    table = create_scratch_table(spark, by_month_of="pickup_datetime")
    table.replace(staging.stage_archive(tables.trip_archive(spark, data_dir)))
    loading.load_new_trips(
        tables.trip_records(spark, data_dir), table, narrow_types=True
    )
    return table.read()


def replay_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months with a snapshot after each, and return the demand tier history for every zone."""
    warehouse = Warehouse(
        create_scratch_folder(spark),
        create_dataframe(spark, [], schemas.ZONE_LOOKUP_SCHEMA),
    )
    return warehouse.replay(tables.trip_records(spark, data_dir)).drop(
        "scd_id", "updated_at"
    )


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hand-edited zone CSV into the zone dimension, quarantining malformed lines."""
    zone_file = f"{create_scratch_folder(spark)}/zones.csv"
    tables.zone_file_lines(spark, data_dir).select("line_text").write.text(zone_file)
    return loading.load_zone_file(
        zone_file, create_scratch_table(spark), rejected=create_scratch_table(spark)
    )


def scan_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived and current files with a merged schema, and return summary statistics per file."""
    landing = write_landing_files(
        tables.trip_archive(spark, data_dir), tables.trip_records(spark, data_dir)
    )
    df = null_non_finite(
        landing.read(make_glob_filter(), schemas.MERGED_TRIP_FILE_SCHEMA)
    )
    return df.groupBy("filename").agg(
        file_month("filename").alias("file_month"),
        expr("count(*) AS raw_rows"),
        expr("coalesce(sum(double(passenger_count)), 0) AS passengers"),
        expr("count_if(payment_type = 1) AS card_rows"),
        expr("count(congestion_surcharge) AS congestion_rows"),
        expr("count(airport_fee) AS airport_rows"),
        expr("count(booking_fee) AS booking_rows"),
        sum_amount("tip_amount").alias("tips"),
    )


def export_monthly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged trips as Parquet partitioned by month, and return the manifest."""
    return exports.export_months(
        inputs.load_staged_trips(spark, data_dir), create_scratch_folder(spark)
    )


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips with their zone names as CSV, and return the data read back from the output."""
    trips = inputs.trips(
        spark, data_dir, "passenger_count", "trip_distance"
    ).withColumn("trip_id", staging.trip_id())
    return exports.export_trips_with_zone_names(
        trips, inputs.zones(spark, data_dir), create_scratch_folder(spark)
    )


def sample_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a small, deterministic test sample of each month's raw rows."""
    return exports.export_sample(
        tables.trip_records(spark, data_dir), create_scratch_folder(spark)
    )
