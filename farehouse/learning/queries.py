"""Queries that run the models on a directory of source tables, using the last months of 2024 as the holdout set."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.learning import anomalies, rhythm_clusters, trip_models, zone_outlook
from farehouse.models import inputs

HELD_OUT_MONTH = date(2024, 12, 1)
HELD_OUT_TRIPS_FROM = datetime(2024, 11, 1)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily December pickups from data through November, alongside the actuals."""
    return zone_outlook.forecast_daily_pickups(
        inputs.trips(spark, data_dir), HELD_OUT_MONTH
    )


def next_month_tier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's demand tier probabilities for December, to flag likely tier changes."""
    return zone_outlook.predict_tiers(
        inputs.load_monthly_demand(spark, data_dir), HELD_OUT_MONTH
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip from November onward, using its route, distance and pickup time."""
    trips = inputs.trips(spark, data_dir, "trip_distance")
    return trip_models.predict_durations(
        trips, inputs.zones(spark, data_dir), HELD_OUT_TRIPS_FROM
    )


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip of 20% or more for each card trip from November onward."""
    trips = inputs.trips(spark, data_dir, "payment_type", "tip_amount")
    return trip_models.predict_generous_tips(
        trips, inputs.zones(spark, data_dir), HELD_OUT_TRIPS_FROM
    )


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into five clusters by hourly demand profile, complementing the volume-based tiers."""
    return rhythm_clusters.cluster_zones(inputs.trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staged trips with an anomalous combination of time, distance, zones and charges."""
    trips = inputs.trips(
        spark, data_dir, "trip_distance", "rate_code_id", "payment_type"
    )
    return anomalies.find_anomalous_trips(trips, inputs.zones(spark, data_dir))
