"""Anomaly detection for trips whose values are individually valid but implausible in combination.

Four features of each trip are compared with its peer group using the median and interquartile
range (IQR), which are robust to outliers. Peer groups that are too small fall back to a global
baseline over all trips.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, nvl

from farehouse.functions.clock import seconds_elapsed
from farehouse.functions.keys import fingerprint
from farehouse.models import staging
from farehouse.models.dimensions import with_zone_names
from farehouse.models.staging import ROUTE_COLUMNS
from farehouse.models.trips import trip_minutes
from farehouse.operators import quantiles
from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint


class AnomalyFeature(NamedTuple):
    """A positive-valued trip metric and the grouping expressions that define its peer group."""

    quantity: str
    circumstances: tuple[str, ...]


DISTANCE_BUCKET = "least(greatest(floor(2 * log2(trip_distance)), -2), 9)"
ANOMALY_FEATURES = {
    "distance": AnomalyFeature("trip_distance", ROUTE_COLUMNS),
    "pace": AnomalyFeature(
        "(seconds + 1) / trip_distance",
        (DISTANCE_BUCKET, "pickup_borough", "hour(pickup_datetime) div 3"),
    ),
    "fare": AnomalyFeature(
        "(fare_amount + 1) / (trip_distance + 1)", (DISTANCE_BUCKET, "rate_code_id")
    ),
    "charges": AnomalyFeature(
        "(abs(total_amount) + 10) / (fare_amount + 10)",
        (DISTANCE_BUCKET, "payment_type"),
    ),
}
MIN_PEER_GROUP_SIZE = 12

# Features are scaled to 100 * ln(value), so one unit is roughly 1%. Flat fares have zero
# variance, so the estimated standard deviation is floored at this many units.
MIN_DEVIATION = 10
IQR_TO_STDDEV_RATIO = 1.349

# With normally distributed features, one in 20,000 trips would reach this score.
ANOMALY_SCORE_THRESHOLD = 5


def score_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a robust z-score per feature (`<feature>_z`), the combined `anomaly_score` and the `main_reason`."""
    enriched_df = with_zone_names(trips, zones, "pickup_").withColumn(
        "seconds", seconds_elapsed("pickup_datetime", "dropoff_datetime")
    )
    features_df = enriched_df.withColumns(
        {
            f"{name}_value": expr(f"rint(100 * ln({feature.quantity}))")
            for name, feature in ANOMALY_FEATURES.items()
        }
        | {
            f"{name}_peers": fingerprint(f"'{name}'", *feature.circumstances)
            for name, feature in ANOMALY_FEATURES.items()
        }
    )
    baselines = eager_checkpoint(_compute_peer_baselines(features_df))
    global_stats = baselines.groupBy("aspect").agg(
        expr("count(*)"),
        expr("max(usual) FILTER (WHERE peers IS NULL)"),
        expr("max(deviation) FILTER (WHERE peers IS NULL)"),
    )
    stats_by_feature = {
        feature_index: stats for feature_index, *stats in global_stats.collect()
    }
    for index, name in enumerate(ANOMALY_FEATURES):
        num_groups, global_median, global_stddev = stats_by_feature.get(
            index, (0, None, None)
        )
        peer_key = f"{name}_peers"
        peer_baselines = baselines.filter(
            f"aspect = {index} AND peers IS NOT NULL"
        ).withColumnRenamed("peers", peer_key)
        z_score = (col(f"{name}_value") - nvl("usual", lit(global_median))) / nvl(
            "deviation", lit(global_stddev)
        )
        joined_df = join_summary(
            features_df, peer_baselines, [peer_key], "size", "left", at_most=num_groups
        )
        features_df = joined_df.select(*features_df.columns, z_score.alias(f"{name}_z"))
    abs_z_scores = {name: f"abs(coalesce({name}_z, 0))" for name in ANOMALY_FEATURES}
    max_abs_z = f"greatest({', '.join(abs_z_scores.values())})"
    reason_cases = " ".join(
        f"WHEN {abs_z} THEN '{name}'" for name, abs_z in abs_z_scores.items()
    )
    return features_df.selectExpr(
        *trips.columns,
        *(f"{name}_z" for name in ANOMALY_FEATURES),
        f"sqrt({' + '.join(f'{abs_z} * {abs_z}' for abs_z in abs_z_scores.values())}) AS anomaly_score",
        f"CASE {max_abs_z} {reason_cases} END AS main_reason",
    )


def find_anomalous_trips(
    trips: DataFrame, zones: DataFrame, min_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return trips scoring at least `min_score`, with their contributing values and rank. Ties share a rank."""
    scored_df = score_trips(trips, zones).filter(col("anomaly_score") >= min_score)
    anomalies = eager_checkpoint(
        scored_df.select(
            staging.trip_id().alias("trip_id"),
            F.round("anomaly_score", 2).alias("anomaly_score"),
            "main_reason",
            "pickup_datetime",
            *ROUTE_COLUMNS,
            "trip_distance",
            trip_minutes().alias("trip_duration_minutes"),
            "fare_amount",
            "total_amount",
            *(f"{name}_z" for name in ANOMALY_FEATURES),
        )
    )
    # An unpartitioned window is safe here: there is only one row per distinct score, rounded to two decimals.
    rank = expr("sum(count) OVER (ORDER BY anomaly_score DESC) - count + 1")
    ranks = eager_checkpoint(
        anomalies.groupBy("anomaly_score").count().withColumn("anomaly_rank", rank)
    )
    return join_summary(anomalies, ranks, ["anomaly_score"], "count").select(
        "anomaly_rank", *anomalies.columns
    )


def _compute_peer_baselines(features_df: DataFrame) -> DataFrame:
    """Compute the median (`usual`) and robust standard deviation (`deviation`) per feature and peer group.

    Rows with null `peers` hold the global baseline over all trips.
    """
    stack_args = ", ".join(
        f"{index}, {name}_peers, {name}_value"
        for index, name in enumerate(ANOMALY_FEATURES)
    )
    unpivoted_df = (
        features_df.selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (aspect, peers, value)"
        )
        .filter("abs(value) < double('inf')")
        .selectExpr("aspect", "stack(2, peers, NULL) AS peers", "value")
    )
    robust_stddev = (
        quantiles.percentile(75) - quantiles.percentile(25)
    ) / IQR_TO_STDDEV_RATIO
    return (
        quantiles.build_distributions(unpivoted_df, ["aspect", "peers"], col("value"))
        .agg(
            quantiles.group_size().alias("size"),
            quantiles.median().alias("usual"),
            greatest(robust_stddev, lit(MIN_DEVIATION)).alias("deviation"),
        )
        .filter(f"peers IS NULL OR size >= {MIN_PEER_GROUP_SIZE}")
    )
