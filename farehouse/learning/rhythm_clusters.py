"""Zone clustering by demand profile, using k-means on hourly pickup shares weighted by trip count."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.constants import collection_literal
from farehouse.operators.sizing import collect_if_small
from farehouse.scratch import eager_checkpoint

NUM_CLUSTERS = 5

# 24 weekday hours followed by 24 weekend hours.
NUM_HOUR_SLOTS = 48
HOUR_SLOT_SQL = "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)"

Profile = list[float]


class ClusterSummary(NamedTuple):
    """A cluster's total pickups per hour slot, plus its largest weighted distance and that zone's profile."""

    counts: list[int]
    worst_misfit: float
    worst_profile: Profile


def cluster_zones(trips: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each pickup zone's trip count, cluster ID and squared distance to the centroid.

    The cluster ID is the lowest `location_id` in the cluster.
    """
    zones = eager_checkpoint(
        trips.filter("pickup_location_id IS NOT NULL")
        .groupBy(
            expr("pickup_location_id AS location_id"), expr(f"{HOUR_SLOT_SQL} AS slot")
        )
        .count()
        .groupBy("location_id")
        .agg(
            expr("sum(count) AS trips"),
            expr("map_from_entries(collect_list((slot, count))) AS by_slot"),
        )
        .selectExpr(
            "location_id",
            "trips",
            f"transform(sequence(0, {NUM_HOUR_SLOTS - 1}), slot -> coalesce(by_slot[slot], 0)) AS counts",
        )
    )
    # Run k-means on the driver unless there are too many zones: an iteration is too cheap to justify a Spark job.
    collected_zones = collect_if_small(zones)
    if collected_zones is None:
        summarize = partial(_summarize_clusters_with_spark, zones)
    else:
        summarize = partial(
            _summarize_clusters_in_memory,
            np.array(collected_zones.sort_by("location_id")["counts"].to_pylist()),
        )
    assignments = _with_nearest_centroid(zones, _fit_centroids(summarize, num_clusters))
    cluster_ids = assignments.groupBy("cluster").agg(
        expr("min(location_id) AS cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        "location_id", "trips", "cluster_id", "distance"
    )


def _fit_centroids(
    summarize: Callable[[list[Profile]], list[ClusterSummary]], num_clusters: int
) -> list[Profile]:
    """Run Lloyd's algorithm from one cluster, seeding a new centroid at the worst-fitting zone on each convergence."""
    centres = [[0.0] * NUM_HOUR_SLOTS]
    while clusters := summarize(centres):
        new_centres = [
            (np.array(cluster.counts) / sum(cluster.counts)).tolist()
            for cluster in clusters
        ]
        if new_centres == centres:
            worst_cluster = max(clusters, key=lambda cluster: cluster.worst_misfit)
            if len(centres) == num_clusters or worst_cluster.worst_misfit == 0:
                break
            new_centres.append(worst_cluster.worst_profile)
        centres = new_centres
    return centres


def _with_nearest_centroid(zones: DataFrame, centres: list[Profile]) -> DataFrame:
    diffs_sql = "zip_with(profile, centre, (share, typical) -> share - typical)"
    squared_distance_sql = (
        f"centre -> aggregate({diffs_sql}, 0D, (total, gap) -> total + gap * gap)"
    )
    return (
        zones.withColumn("profile", expr("transform(counts, count -> count / trips)"))
        .withColumn("centres", collection_literal(centres, "array<array<double>>"))
        .withColumn("distances", expr(f"transform(centres, {squared_distance_sql})"))
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "array_position(distances, distance) AS cluster",
        )
    )


def _summarize_clusters_with_spark(
    zones: DataFrame, centres: list[Profile]
) -> list[ClusterSummary]:
    summaries = (
        _with_nearest_centroid(zones, centres)
        .groupBy("cluster")
        .agg(
            expr(
                f"array({', '.join(f'sum(counts[{slot}])' for slot in range(NUM_HOUR_SLOTS))})"
            ),
            expr("max(trips * distance)"),
            expr("min_by(profile, (-trips * distance, location_id))"),
        )
    )
    return [ClusterSummary(*summary) for _, *summary in sorted(summaries.collect())]


def _summarize_clusters_in_memory(
    counts: np.ndarray, centres: list[Profile]
) -> list[ClusterSummary]:
    if not len(counts):
        return []
    trip_totals = counts.sum(axis=1)
    profiles = counts / trip_totals[:, None]
    distances = np.array([((profiles - centre) ** 2).sum(axis=1) for centre in centres])
    labels = distances.argmin(axis=0)
    weighted_distances = trip_totals * distances.min(axis=0)
    return [
        ClusterSummary(
            counts[mask].sum(axis=0).tolist(),
            weighted_distances[mask].max(),
            profiles[mask][weighted_distances[mask].argmax()].tolist(),
        )
        for mask in (labels == cluster for cluster in np.unique(labels))
    ]
