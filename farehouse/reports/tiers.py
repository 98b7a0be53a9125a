"""Reports on zone demand tier changes, based on the tier history and monthly tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lag, row_number, struct, when

from farehouse.functions.amounts import from_cents, rounded_ratio
from farehouse.functions.clock import next_month_start
from farehouse.models.demand import TIERS, tier_level, with_tiers
from farehouse.models.dimensions import with_zone_names
from farehouse.models.history import build_peak_month_history
from farehouse.models.trips import pickup_month
from farehouse.operators.versions import is_valid_at
from farehouse.reports.routes import aggregate_routes_by_month
from farehouse.scratch import eager_checkpoint

# Progressively wider sets of tracked columns. A change in any tracked column creates a new version.
TRACKED_COLUMN_SETS = {
    "tier": ("demand_tier",),
    "tier_count": ("demand_tier", "trip_count"),
    "tier_count_fare": ("demand_tier", "trip_count", "avg_fare"),
}

# A zone is borderline if its trip count is within this percentage of the minimum of any tier above the lowest.
BORDERLINE_PERCENT = 10


def compute_summary_metrics(
    trips: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Summarize trips and tier history in one row. `history` defaults to that of a month-by-month load."""
    monthly_totals = eager_checkpoint(
        trips.groupBy(
            expr("pickup_location_id AS location_id"), pickup_month().alias("month")
        ).agg(
            expr("count(*) AS trip_count"),
            expr("date(min(pickup_datetime)) AS first_day"),
            expr("date(max(pickup_datetime)) AS last_day"),
        )
    )
    if history is None:
        history = build_peak_month_history(with_tiers(monthly_totals))
    versions = history.select("location_id", "valid_from", "valid_to")
    return (
        monthly_totals.drop("location_id")
        .unionByName(versions, allowMissingColumns=True)
        .agg(
            expr("coalesce(sum(trip_count), 0) AS total_trips"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
            expr("count(DISTINCT month) AS months_loaded"),
            expr("count(DISTINCT location_id) AS zones_tracked"),
            expr("count(valid_from) AS versions"),
            expr("count(valid_from) - count(valid_to) AS open_versions"),
        )
    )


def classify_tier_changes(history: DataFrame) -> DataFrame:
    """Return each zone's first and last tier, counts of upward and downward changes, and overall pattern."""
    level = tier_level("demand_tier")
    pattern = """CASE
        WHEN ups > 0 AND downs > 0 THEN 'oscillating' WHEN ups > 0 THEN 'rising' WHEN downs > 0 THEN 'falling'
        ELSE 'stable' END"""
    return (
        history.withColumn(
            "move",
            level
            - lag(level).over(Window.partitionBy("location_id").orderBy("valid_from")),
        )
        .groupBy("location_id")
        .agg(
            expr("min_by(demand_tier, valid_from) AS first_tier"),
            expr("max_by(demand_tier, valid_from) AS last_tier"),
            expr("count_if(move > 0) AS ups"),
            expr("count_if(move < 0) AS downs"),
        )
        .withColumn("pattern", expr(pattern))
    )


def summarize_stability(history: DataFrame) -> DataFrame:
    """Return two summary rows: one for zones whose tier never changed and one for the rest."""
    row_structs = ", ".join(
        f"struct('{label}' AS stability, count_if({predicate}) AS zones, coalesce(sum(if({predicate}, count, 0)), 0) AS versions)"
        for label, predicate in {"stable": "count = 1", "changed": "count > 1"}.items()
    )
    return (
        history.groupBy("location_id")
        .count()
        .selectExpr(f"array({row_structs}) AS lines", "count(*) AS all_zones")
        .selectExpr("inline(lines)", "all_zones")
        .withColumn("zone_pct", rounded_ratio("100 * zones", "all_zones", 1))
        .drop("all_zones")
    )


def compute_net_drift(history: DataFrame) -> DataFrame:
    """Count zones by first and last tier, with the direction of the net change."""
    level_delta = tier_level("last_tier") - tier_level("first_tier")
    direction = (
        when(level_delta > 0, "up").when(level_delta < 0, "down").otherwise("none")
    )
    zone_counts = (
        classify_tier_changes(history)
        .groupBy("first_tier", "last_tier")
        .agg(expr("count(*) AS zones"))
    )
    return zone_counts.withColumn("direction", direction)


def find_most_changed_zones(
    history: DataFrame, zones: DataFrame, top: int = 3
) -> DataFrame:
    """Return the zones with the most tier changes and their tier paths. Ties are broken by lowest location ID."""
    sort_keys = (desc("changes"), "location_id")
    paths = history.groupBy("location_id").agg(
        expr("count(*) - 1 AS changes"),
        expr(
            "listagg(demand_tier, ' -> ') WITHIN GROUP (ORDER BY valid_from) AS tier_path"
        ),
    )
    top_zones = paths.filter("changes > 0").orderBy(*sort_keys).limit(top)
    ranked = top_zones.withColumn(
        "change_rank", row_number().over(Window.orderBy(*sort_keys))
    )
    return with_zone_names(ranked, zones).select(
        "change_rank", "location_id", "zone", "borough", "changes", "tier_path"
    )


def compute_tracking_sensitivity(demand: DataFrame) -> DataFrame:
    """Count the zones that changed since the previous calendar month, for each set of tracked columns."""
    zone_window = Window.partitionBy("location_id").orderBy("month")
    change_flags = {
        set_name: ~struct(*columns).eqNullSafe(lag(struct(*columns)).over(zone_window))
        for set_name, columns in TRACKED_COLUMN_SETS.items()
    }
    return (
        demand.filter("location_id IS NOT NULL")
        .withColumns(
            change_flags
            | {
                "follows": lag(next_month_start("month")).over(zone_window)
                == col("month")
            }
        )
        .filter("follows")
        .unpivot("month", list(change_flags), "column_set", "changed")
        .groupBy("month", "column_set")
        .agg(
            expr("count(*) AS compared_zones"),
            expr("count_if(changed) AS changed_zones"),
        )
        .withColumn("changed_share", expr("changed_zones / compared_zones"))
    )


def count_transitions(demand: DataFrame) -> DataFrame:
    """Count transitions between each pair of tiers across consecutive calendar months."""
    current_state = struct(next_month_start("month").alias("until"), "demand_tier")
    return (
        demand.filter("location_id IS NOT NULL")
        .withColumn(
            "previous",
            lag(current_state).over(Window.partitionBy("location_id").orderBy("month")),
        )
        .filter("previous.until = month")
        .groupBy(
            expr("previous.demand_tier AS from_tier"), expr("demand_tier AS to_tier")
        )
        .agg(expr("count(*) AS moves"))
        .withColumn("share", expr("moves / sum(moves) OVER (PARTITION BY from_tier)"))
    )


def summarize_boundary_zones(demand: DataFrame) -> DataFrame:
    """Count the months each zone was near a tier boundary and the tier changes involving those months."""
    thresholds = (
        f"min(if(demand_tier = '{tier}', trip_count, NULL)) OVER (PARTITION BY month)"
        for tier in TIERS[1:]
    )
    is_near_threshold = f"cut -> cut IS NOT NULL AND 100 * abs(trip_count - cut) <= {BORDERLINE_PERCENT} * cut"
    zone_window = "(PARTITION BY location_id ORDER BY month)"
    return (
        demand.withColumn("cuts", array(*map(expr, thresholds)))
        .filter("location_id IS NOT NULL")
        .withColumn("borderline", expr(f"exists(cuts, {is_near_threshold})"))
        .selectExpr(
            "location_id",
            "borderline",
            f"demand_tier != lag(demand_tier) OVER {zone_window} AS changed",
            f"lag(borderline) OVER {zone_window} AS was_borderline",
        )
        .groupBy("location_id")
        .agg(
            expr("count(*) AS months"),
            expr("count_if(borderline) AS borderline_months"),
            expr("count_if(changed) AS tier_changes"),
            expr(
                "count_if(changed AND (borderline OR was_borderline)) AS borderline_changes"
            ),
        )
    )


def aggregate_trips_by_tier(trips: DataFrame) -> DataFrame:
    """Aggregate monthly trips and revenue by pickup and dropoff zone tier as of pickup time.

    Tiers come from the month-by-month history, whose versions align with month boundaries. Trips with
    the same route and month therefore share tiers and can be aggregated before the point-in-time join.
    """
    flows = eager_checkpoint(aggregate_routes_by_month(trips).drop("minutes"))
    pickups = flows.groupBy("month", expr("pickup_location_id AS location_id"))
    history = eager_checkpoint(
        build_peak_month_history(
            with_tiers(pickups.agg(expr("sum(trips) AS trip_count")))
        )
    )
    for endpoint in ("pickup", "dropoff"):
        versions = history.select(
            "location_id", "demand_tier", "valid_from", "valid_to"
        )
        flows = flows.join(
            versions,
            expr(f"{endpoint}_location_id = location_id") & is_valid_at("month"),
            "left",
        ).select(
            *flows.columns,
            expr(f"coalesce(demand_tier, 'Untracked') AS {endpoint}_tier"),
        )
    return flows.groupBy("month", "pickup_tier", "dropoff_tier").agg(
        expr("sum(trips) AS trips"), from_cents(F.sum("cents")).alias("revenue")
    )
