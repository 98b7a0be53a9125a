"""Next-month pickup and demand tier forecasts for each zone, alongside the actuals."""

from __future__ import annotations

from calendar import monthrange
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    expr,
    lit,
)

from farehouse.functions.clock import truncate_to_day
from farehouse.functions.constants import collection_literal
from farehouse.models.demand import DEMAND_WINDOW_SPEC, TIERS
from farehouse.scratch import eager_checkpoint

# Half-life of the exponential decay used to estimate a zone's demand level.
LEVEL_HALF_LIFE_DAYS = 42
# Weight of the citywide prior: a zone's own weekly seasonality dominates above this many trips.
SEASONALITY_PRIOR_TRIPS = 300

# Half-life of the exponential decay used to average a zone's monthly rank.
RANK_HALF_LIFE_MONTHS = 2
# The average rank is discretized into this many buckets, four per tier.
NUM_RANK_BUCKETS = 12


def forecast_daily_pickups(trips: DataFrame, month: date) -> DataFrame:
    """Return actual, historical mean and forecast pickups per known zone and day of the month starting at `month`.

    The forecast is the zone's recent level times its day-of-week seasonal factor, both estimated only from prior days.
    """
    daily_counts = eager_checkpoint(
        trips.groupBy(
            expr("pickup_location_id AS location_id"),
            truncate_to_day("pickup_datetime").alias("date_day"),
        ).count()
    )
    days_ahead = range(monthrange(month.year, month.month)[1])
    return (
        _estimate_level_and_seasonality(
            daily_counts.filter(col("date_day") < month), month
        )
        .withColumn("days_ahead", explode(lit(list(days_ahead))))
        .withColumn("date_day", date_add(lit(month), "days_ahead"))
        .join(
            daily_counts.filter(col("date_day") >= month),
            ["location_id", "date_day"],
            "left",
        )
        .selectExpr(
            "location_id",
            "date_day",
            "coalesce(count, 0) AS actual_trips",
            "baseline_trips",
            "level * rhythm[weekday(date_day)] AS forecast_trips",
        )
    )


def _estimate_level_and_seasonality(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each zone's overall and exponentially weighted mean daily pickups, and its day-of-week factors."""
    city_stats = (
        daily_counts.groupBy(F.weekday("date_day"))
        .agg(F.sum("count"), F.min("date_day"))
        .collect()
    )
    city_trips = Counter({weekday: count for weekday, count, _ in city_stats})
    lags = range(
        1,
        1
        + max(((cutoff - first_day).days for _, _, first_day in city_stats), default=1),
    )
    days_per_weekday = Counter((cutoff - timedelta(lag)).weekday() for lag in lags)

    weights = [int(10_000 * 0.5 ** (lag / LEVEL_HALF_LIFE_DAYS)) for lag in lags]
    weight = element_at(
        collection_literal(weights, "array<bigint>"), datediff(lit(cutoff), "date_day")
    )

    def seasonal_factor(weekday: int) -> Column:
        if not days_per_weekday[weekday]:
            return lit(1.0)
        zone_trips = expr(f"sum(if(weekday(date_day) = {weekday}, count, 0))")
        prior_trips = (
            SEASONALITY_PRIOR_TRIPS * city_trips[weekday] / max(city_trips.total(), 1)
        )
        smoothed_share = (zone_trips + prior_trips) / (
            F.sum("count") + SEASONALITY_PRIOR_TRIPS
        )
        return smoothed_share * len(lags) / days_per_weekday[weekday]

    return (
        daily_counts.filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(
            (F.sum("count") / len(lags)).alias("baseline_trips"),
            (F.sum(col("count") * weight) / sum(weights)).alias("level"),
            array(*map(seasonal_factor, range(7))).alias("rhythm"),
        )
    )


def predict_tiers(demand: DataFrame, month: date) -> DataFrame:
    """Return each known zone's previous tier, actual tier and predicted tier probabilities for `month`.

    A zone's state is its last tier and its bucketed, recency-weighted mean rank (`standing`). Probabilities
    come from historical transition frequencies for that state, so they are split across tiers for a zone
    near a boundary. `demand` is read several times, so materialize or checkpoint it first.
    """
    zone_window = "(PARTITION BY location_id ORDER BY month)"
    weight = f"power(2, months_between(date(month), date'{month}') / {RANK_HALF_LIFE_MONTHS})"
    weighted_rank = (
        f"sum(rank * {weight}) OVER {zone_window} / sum({weight}) OVER {zone_window}"
    )
    states = (
        demand.filter(f"month < timestamp_ntz'{month}'")
        .selectExpr(
            "*",
            f"(row_number() OVER ({DEMAND_WINDOW_SPEC}) - 0.5D) / count(*) OVER (PARTITION BY month) AS rank",
        )
        .filter("location_id IS NOT NULL")
        .selectExpr(
            "location_id",
            "demand_tier AS last_tier",
            f"int({NUM_RANK_BUCKETS} * {weighted_rank}) AS standing",
            f"lead(demand_tier) OVER {zone_window} AS next_tier",
        )
    )
    transition_probs = states.groupBy("last_tier", "standing").agg(
        *map(_tier_probability, TIERS)
    )
    actual_tiers = demand.filter(f"month = timestamp_ntz'{month}'").selectExpr(
        "location_id", "demand_tier AS actual_tier"
    )
    return (
        states.filter("next_tier IS NULL")
        .join(transition_probs, ["last_tier", "standing"])
        .join(actual_tiers, "location_id", "left")
        .select(
            "location_id", "last_tier", "actual_tier", "p_low", "p_medium", "p_high"
        )
    )


def _tier_probability(tier: str) -> Column:
    # Smooth each state with one pseudo-observation, weighted toward staying in the same tier.
    pseudo_count = f"if(last_tier = '{tier}', 0.8D, 0.1D)"
    return expr(
        f"(count_if(next_tier = '{tier}') + {pseudo_count}) / (count(next_tier) + 1) AS p_{tier.lower()}"
    )
