"""Revenue and tipping reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.amounts import from_cents, sum_as_cents, sum_of_cents
from farehouse.models.dimensions import with_zone_names
from farehouse.models.trips import pickup_month, tip_pct
from farehouse.operators import quantiles
from farehouse.sources.literals import create_dataframe

# Maps each rollup measure to the source column it sums.
REVENUE_MEASURES = {
    "fares": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "revenue": "total_amount",
}

# Maps each distance band to its exclusive upper bound in miles.
DISTANCE_BANDS = {"under_2": 2, "2_to_5": 5, "5_to_10": 10}
LONGEST_BAND = "10_plus"


def build_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by month, borough and zone, with a grand total. `grain` identifies the level."""
    zone_totals = trips.groupBy(
        pickup_month().alias("month"), expr("pickup_location_id AS location_id")
    ).agg(
        expr("count(*) AS trips"),
        *(
            sum_as_cents(column).alias(measure)
            for measure, column in REVENUE_MEASURES.items()
        ),
    )
    # Spark's rollup omits the grand total on empty input, so add a zero-trip row to guarantee one.
    placeholder = create_dataframe(trips.sparkSession, [(0,)], "trips bigint")
    grain = """CASE
        WHEN grouping(month) = 1 THEN 'all' WHEN grouping(borough) = 1 THEN 'month'
        WHEN grouping(location_id) = 1 THEN 'borough' ELSE 'zone' END"""
    return (
        with_zone_names(zone_totals, zones)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("month", "borough", "location_id")
        .agg(
            expr(grain).alias("grain"),
            expr("sum(trips) AS trips"),
            *(
                from_cents(sum_of_cents(measure)).alias(measure)
                for measure in REVENUE_MEASURES
            ),
        )
        .filter("trips > 0 OR grain = 'all'")
        .select("grain", "month", "borough", "location_id", "trips", *REVENUE_MEASURES)
    )


def summarize_tips(trips: DataFrame) -> DataFrame:
    """Compute tipped trip counts and the mean and exact median tip percentage by payment type and distance band."""
    band_cases = " ".join(
        f"WHEN trip_distance < {miles} THEN '{band}'"
        for band, miles in DISTANCE_BANDS.items()
    )
    banded_trips = trips.filter(
        "fare_amount > 0 AND tip_amount IS NOT NULL"
    ).withColumn("distance_band", expr(f"CASE {band_cases} ELSE '{LONGEST_BAND}' END"))
    tipped_count = expr("count_if(tip_amount > 0) AS tipped")
    return quantiles.build_distributions(
        banded_trips, ["payment_type", "distance_band"], tip_pct(), tipped_count
    ).agg(
        quantiles.group_size().alias("trips"),
        expr("sum(tipped) AS tipped_trips"),
        expr("sum(value * occurrences) / sum(occurrences) AS avg_tip_pct"),
        quantiles.median().alias("median_tip_pct"),
    )
