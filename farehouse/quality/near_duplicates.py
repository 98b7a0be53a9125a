"""Detect trips that were resent with shifted timestamps, which key-based deduplication misses.

Two trips match if they share a blocking key and both their pickup and dropoff times are within a
tolerance. To avoid pairwise comparisons, trips are bucketed into a grid of pickup by dropoff time,
with cells as wide as the tolerance. All trips in a cell match, a single sweep determines whether
two adjacent cells are linked by a match, and the groups are the connected components of cells.
The cost stays linear in the number of trips, even if most of them form a single group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr

from farehouse.functions.clock import epoch_micros, time_bucket_index
from farehouse.functions.keys import fingerprint
from farehouse.models import staging
from farehouse.models.staging import ROUTE_COLUMNS, TRIP_KEY
from farehouse.operators.components import connected_components
from farehouse.operators.dedupe import find_candidate_matches
from farehouse.operators.sizing import fits_broadcast, join_summary
from farehouse.scratch import eager_checkpoint

TOLERANCE_SECONDS = 60
BLOCKING_KEY = ("vendor_id", *ROUTE_COLUMNS, "fare_amount", "total_amount")

# Time slots per span when prefiltering candidates. Only trips in a span's last slot are replicated to the next span.
SLOTS_PER_SPAN = 8

# (pickup, dropoff) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_near_duplicate_groups(
    valid_df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Group matching trips transitively and return each near-duplicate with its group's size and earliest trip."""
    points_df = eager_checkpoint(
        _assign_grid_cells(
            _find_candidate_trips(valid_df, tolerance_seconds), tolerance_seconds
        )
    )
    components_df = connected_components(_find_linked_cells(points_df))
    members_df = (
        points_df.withColumn("node", _cell_id("x", "y"))
        .join(components_df, "node", "left")
        .selectExpr(
            "trip_id",
            "pickup_datetime",
            "dropoff_datetime",
            "coalesce(component, node) AS component",
        )
    )
    groups_df = members_df.groupBy("component").agg(
        expr("min_by(trip_id, (pickup_datetime, dropoff_datetime)) AS group_trip_id"),
        expr("count(*) AS group_size"),
    )
    return join_summary(
        members_df,
        eager_checkpoint(groups_df.filter("group_size > 1")),
        ["component"],
        "group_size",
    ).select("trip_id", "pickup_datetime", "group_trip_id", "group_size")


def _find_candidate_trips(valid_df: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return a superset of the trips that share a blocking key with another in the same or an adjacent pickup slot."""
    bucketed_df = valid_df.select(
        *TRIP_KEY,
        fingerprint(*BLOCKING_KEY).alias("bill"),
        time_bucket_index("pickup_datetime", tolerance_seconds).alias("slot"),
    )
    times_differ_sql = "min(pickup_datetime) < max(pickup_datetime) OR min(dropoff_datetime) < max(dropoff_datetime)"
    first_slot, last_slot = (
        time_bucket_index(f"{agg_func}(pickup_datetime)", tolerance_seconds)
        for agg_func in ("min", "max")
    )
    spans = expr(
        f"sequence(slot div {SLOTS_PER_SPAN}, (slot + 1) div {SLOTS_PER_SPAN})"
    )
    candidate_slots_df = eager_checkpoint(
        bucketed_df.withColumn("span", explode(spans))
        .groupBy("bill", "span")
        .agg(
            expr(times_differ_sql).alias("is_crowded"),
            first_slot.alias("first_slot"),
            last_slot.alias("last_slot"),
        )
        .filter("is_crowded")
        .selectExpr("bill", "explode(sequence(first_slot, last_slot)) AS slot")
    )
    if fits_broadcast(candidate_slots_df):
        return bucketed_df.join(
            broadcast(candidate_slots_df), ["bill", "slot"], "left_semi"
        ).distinct()
    # Deduplicate before the shuffle join to avoid skew: all copies of a trip would go to one task.
    candidates_df = find_candidate_matches(
        bucketed_df, candidate_slots_df, ["bill", "slot"]
    ).distinct()
    return candidates_df.join(
        candidate_slots_df.hint("merge"), ["bill", "slot"], "left_semi"
    )


def _assign_grid_cells(trips_df: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Assign each trip a grid cell (`x`, `y`) and its offsets within that cell."""
    cell_width_micros = tolerance_seconds * 1_000_000
    return trips_df.select(
        staging.trip_id().alias("trip_id"),
        "pickup_datetime",
        "dropoff_datetime",
        staging.key_id(BLOCKING_KEY).alias("bill"),
        time_bucket_index("pickup_datetime", tolerance_seconds).alias("x"),
        time_bucket_index("dropoff_datetime", tolerance_seconds).alias("y"),
        (epoch_micros("pickup_datetime") % cell_width_micros).alias("x_offset"),
        (epoch_micros("dropoff_datetime") % cell_width_micros).alias("y_offset"),
    )


def _find_linked_cells(points_df: DataFrame) -> DataFrame:
    """Return edges between adjacent cells that contain a matching pair of trips.

    A trip in the next cell along an axis is within the tolerance if and only if its offset is no
    greater. Multiplying the offsets by the direction (`dx`, `dy`) also zeroes out an unchanged axis
    and gives one condition for every neighbour: some trip in the far cell has both offsets less
    than or equal to those of some trip in the near cell.
    """
    stack_args = ", ".join(
        f"{dx}, {dy}, {is_far}" for dx, dy in NEIGHBOUR_OFFSETS for is_far in (0, 1)
    )
    cell_pair_key = ("x", "y", "bill", "dx", "dy")
    sweep_window = (
        Window.partitionBy(*cell_pair_key)
        .orderBy("along")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        points_df.selectExpr(
            "*",
            f"stack({2 * len(NEIGHBOUR_OFFSETS)}, {stack_args}) AS (dx, dy, is_far)",
        )
        .withColumns({"x": expr("x - is_far * dx"), "y": expr("y - is_far * dy")})
        .groupBy(*cell_pair_key, expr("dx * x_offset AS along"))
        .agg(
            expr("max(if(is_far = 0, dy * y_offset, NULL)) AS near"),
            expr("min(if(is_far = 1, dy * y_offset, NULL)) AS far"),
        )
        .withColumn("far", F.min("far").over(sweep_window))
        .filter("far <= near")
        .select(_cell_id("x", "y").alias("a"), _cell_id("x + dx", "y + dy").alias("b"))
    )


def _cell_id(x: str, y: str) -> Column:
    return expr(f"concat_ws(' ', {x}, {y}, bill)")
