"""Queries that build the core models from the source tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farehouse.models import demand, history, inputs, staging, trips
from farehouse.models.staging import LATEST_VALID_PICKUP
from farehouse.sources.stored import create_scratch_table


def stg_trips(
    spark: SparkSession,
    data_dir: str,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> DataFrame:
    """Materialize staged trips: validated, limited to their file's month, renamed and deduplicated by trip key."""
    return inputs.create_staging_table(spark, data_dir, latest_valid_pickup).read()


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trip key in the raw data, valid or not, with its surrogate key and row count."""
    key_counts = (
        inputs.load_renamed_trips(spark, data_dir)
        .groupBy(*staging.TRIP_KEY)
        .agg(expr("count(*) AS raw_rows"))
    )
    return key_counts.select(staging.trip_id().alias("trip_id"), "*")


def int_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged trips with zone names, duration, pickup month and tip percentage."""
    return trips.enrich_trips(
        inputs.load_staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the trip-level fact table that analysts query."""
    facts = trips.build_trip_facts(inputs.load_staged_trips(spark, data_dir))
    return create_scratch_table(spark, by_month_of="pickup_datetime").replace(facts)


def int_zone_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand per pickup zone, ranked into Low, Medium and High terciles within each month."""
    return demand.monthly_demand(inputs.trips(spark, data_dir))


def int_zone_current_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's demand and tier for the month with the most trips."""
    return demand.get_current_demand(inputs.load_monthly_demand(spark, data_dir))


def mart_zone_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each zone's monthly trip count, average fare and duration, and tier, with zone and borough names."""
    monthly_demand = demand.monthly_demand(inputs.trips(spark, data_dir))
    summary = demand.build_demand_summary(monthly_demand, inputs.zones(spark, data_dir))
    return demand.sort_for_report(create_scratch_table(spark).replace(summary))


def tier_history_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tier history that also tracks non-peak months with at least half the previous peak's trips."""
    versions = history.build_substantial_month_history(
        inputs.load_monthly_demand(spark, data_dir)
    )
    return versions.drop("avg_fare", "avg_trip_duration_minutes")
