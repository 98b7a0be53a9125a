"""Common input models for reports, built from the source tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.demand import monthly_demand
from farehouse.models.dimensions import stage_zones
from farehouse.models.history import build_peak_month_history
from farehouse.models.staging import (
    LATEST_VALID_PICKUP,
    stage_trips_pruned,
    stage_trips,
    stage_trips_for_table,
    valid_rows,
    rename_to_staging,
)
from farehouse.scratch import eager_checkpoint
from farehouse.sources import tables
from farehouse.sources.stored import StoredTable, create_scratch_table


def load_renamed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows with staging column names."""
    return rename_to_staging(tables.trip_records(spark, data_dir))


def load_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw rows with staging column names, including duplicates."""
    return valid_rows(tables.trip_records(spark, data_dir))


def load_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged trips with all columns."""
    return stage_trips(tables.trip_records(spark, data_dir))


def create_staging_table(
    spark: SparkSession,
    data_dir: str,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> StoredTable:
    """Write staged trips to a new table in the shared scratch directory."""
    table = create_scratch_table(spark, by_month_of="pickup_datetime")
    table.replace(
        stage_trips_for_table(
            table, tables.trip_records(spark, data_dir), latest_valid_pickup
        ),
        clustered=True,
    )
    return table


def trips(spark: SparkSession, data_dir: str, *detail_cols: str) -> DataFrame:
    """Load staged trips with the key and requested detail columns, which is much cheaper than loading all columns."""
    return stage_trips_pruned(tables.trip_records(spark, data_dir), *detail_cols)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone dimension."""
    return stage_zones(tables.zone_lookup(spark, data_dir))


def load_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly demand per zone, checkpointed so that repeated reads do not recompute it."""
    return eager_checkpoint(monthly_demand(trips(spark, data_dir)))


def load_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier history that loading the trips month by month would produce."""
    return build_peak_month_history(load_monthly_demand(spark, data_dir))
