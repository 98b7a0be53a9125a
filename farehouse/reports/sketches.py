"""Approximate dashboard metrics, computed from sketches whose size does not grow with the trip count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    when,
)

from farehouse.functions.clock import truncate_to_month, year_month
from farehouse.functions.keys import fingerprint
from farehouse.models.staging import ROUTE_COLUMNS, TRIP_KEY
from farehouse.models.trips import HAS_ROUTE, trip_measures

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of fare, distance and duration per pickup month and overall (`all`)."""
    measures = trip_measures()
    probabilities = [pct / 100 for pct in percentiles]
    return (
        trips.select(
            truncate_to_month("pickup_datetime").alias("month"),
            *(
                column.cast("double").alias(measure)
                for measure, column in measures.items()
            ),
        )
        .rollup("month")
        .agg(
            expr("count(*) AS trips"),
            *(
                percentile_approx(measure, probabilities, QUANTILE_ACCURACY).alias(
                    measure
                )
                for measure in measures
            ),
        )
        .unpivot(["month", "trips"], list(measures), "measure", "estimates")
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .select(
            coalesce(year_month("month"), lit("all")).alias("period"),
            "measure",
            lit(list(percentiles))[col("position")].alias("pct"),
            "trips",
            "estimate",
        )
    )


def build_monthly_sketches(valid_trips: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of trips and routes per pickup month, avoiding a deduplication shuffle."""
    route_hash = when(expr(HAS_ROUTE), fingerprint(*ROUTE_COLUMNS))
    return valid_trips.groupBy(truncate_to_month("pickup_datetime").alias("month")).agg(
        expr("count(*) AS valid_rows"),
        hll_sketch_agg(fingerprint(*TRIP_KEY), REGISTER_BITS).alias("trips"),
        hll_sketch_agg(route_hash, REGISTER_BITS).alias("routes"),
    )


def estimate_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct trips and routes per month, per quarter and overall (`all`)."""
    periods = array(
        year_month("month"),
        expr("concat(year(month), '-Q', quarter(month))"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            expr("sum(valid_rows) AS valid_rows"),
            expr("hll_sketch_estimate(hll_union_agg(trips)) AS est_trips"),
            expr("hll_sketch_estimate(hll_union_agg(routes)) AS est_routes"),
        )
    )
