"""Trip-level models that train on trips before a cutoff and score trips at or after it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, greatest, lit, log

from farehouse.functions.clock import wall_clock
from farehouse.learning.additive import (
    LOGISTIC_LOSS,
    HUBER_LOSS,
    AdditiveModel,
    fit_additive,
)
from farehouse.models import staging
from farehouse.models.dimensions import with_route_names, with_zone_names
from farehouse.models.trips import tip_pct, trip_minutes

CARD_PAYMENT = 1
GENEROUS_TIP_PCT = 20

# Limited to features known at pickup time, plus the trip distance.
DURATION_FACTORS = {
    "rough_distance": "floor(log2(trip_distance))",
    "distance": "floor(5 * log2(trip_distance))",
    "boroughs": "xxhash64(pickup_borough, isnull(pickup_borough), dropoff_borough)",
    "hour": "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)",
    "pickup": "pickup_location_id",
    "dropoff": "dropoff_location_id",
}
DURATION_PASSES = (
    ["rough_distance"],
    ["distance"],
    ["boroughs", "hour"],
    ["pickup", "dropoff", "distance"],
)

TIP_FACTORS = {
    "borough": "xxhash64(pickup_borough)",
    "hour": "hour(pickup_datetime)",
    "vendor": "vendor_id",
    "fare": "floor(2 * log2(fare_amount))",
    "pickup": "pickup_location_id",
}
TIP_PASSES = (["borough"], ["hour", "vendor", "fare", "pickup"])

# The training target is log(duration / baseline), since traffic has a multiplicative effect on duration.
BASELINE_DURATION_MINUTES = 12


def predict_durations(
    trips: DataFrame, zones: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the actual and predicted duration in minutes for each trip at or after the cutoff."""
    train_df, test_df = _train_test_split(with_route_names(trips, zones), cutoff)
    log_ratio = log(greatest(trip_minutes(), lit(0.5)) / BASELINE_DURATION_MINUTES)
    model = fit_additive(
        train_df, DURATION_FACTORS, log_ratio, HUBER_LOSS, DURATION_PASSES
    )
    predicted_minutes = BASELINE_DURATION_MINUTES * exp("score")
    return _with_model_score(test_df, model).select(
        staging.trip_id().alias("trip_id"),
        trip_minutes().alias("actual_minutes"),
        predicted_minutes.alias("predicted_minutes"),
    )


def predict_generous_tips(
    trips: DataFrame, zones: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the `is_generous` label and predicted probability for each card trip at or after the cutoff.

    Other trips are excluded because cash tips are not recorded, so the model would only learn the payment type.
    """
    card_trips = trips.filter(f"payment_type = {CARD_PAYMENT}").withColumn(
        "is_generous", tip_pct() >= GENEROUS_TIP_PCT
    )
    train_df, test_df = _train_test_split(
        with_zone_names(card_trips.dropna(subset="is_generous"), zones, "pickup_"),
        cutoff,
    )
    model = fit_additive(
        train_df, TIP_FACTORS, col("is_generous").cast("int"), LOGISTIC_LOSS, TIP_PASSES
    )
    probability = expr("1 / (1 + exp(-score)) AS probability")
    return _with_model_score(test_df, model).select(
        staging.trip_id().alias("trip_id"), "is_generous", probability
    )


def _with_model_score(trips: DataFrame, model: AdditiveModel | None) -> DataFrame:
    return (
        model.scored(trips)
        if model
        else trips.withColumn("score", lit(None).cast("double"))
    )


def _train_test_split(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_datetime") < wall_clock(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
