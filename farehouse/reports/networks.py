"""Graph analytics with zones as nodes and trips as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.clock import seconds_elapsed
from farehouse.models.trips import filter_trips_with_route
from farehouse.operators import quantiles
from farehouse.operators.communities import find_communities
from farehouse.operators.graphs import page_rank, shortest_paths

# Minimum sample size for a route to be used as an edge in the travel time graph.
MIN_LEG_TRIPS = 3


def compute_centrality(trips_df: DataFrame) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank score, with edges weighted by trip count."""
    return page_rank(_count_trips_per_edge(trips_df)).selectExpr(
        "node AS location_id",
        "weight_out AS departures",
        "weight_in AS arrivals",
        "score",
    )


def compute_travel_times(trips_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, with edges weighted by median trip duration."""
    duration_seconds = seconds_elapsed("pickup_datetime", "dropoff_datetime")
    edges_df = (
        quantiles.build_distributions(
            _to_edges(trips_df), ["source", "target"], duration_seconds
        )
        .agg(
            quantiles.percentile(50).alias("weight"),
            quantiles.group_size().alias("trips"),
        )
        .filter(f"trips >= {MIN_LEG_TRIPS}")
        .drop("trips")
    )
    return shortest_paths(edges_df).selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        "distance AS best_seconds",
        "hops AS legs",
        "weight AS direct_seconds",
    )


def find_service_areas(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Detect communities of zones in the trip graph, with modularity at least as high as grouping by borough."""
    boroughs_df = zones_df.selectExpr("location_id AS node", "borough AS label")
    return find_communities(_count_trips_per_edge(trips_df), boroughs_df).selectExpr(
        "node AS location_id",
        "degree AS trip_ends",
        "community AS community_id",
        "modularity",
    )


def _to_edges(trips_df: DataFrame) -> DataFrame:
    return filter_trips_with_route(trips_df).withColumnsRenamed(
        {"pickup_location_id": "source", "dropoff_location_id": "target"}
    )


def _count_trips_per_edge(trips_df: DataFrame) -> DataFrame:
    return (
        _to_edges(trips_df).groupBy("source", "target").agg(expr("count(*) AS weight"))
    )
