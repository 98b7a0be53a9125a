from __future__ import annotations

import math
from collections import Counter

import pytest

from farehouse.models import inputs
from farehouse.models.demand import (
    get_current_demand,
    build_demand_summary,
    monthly_demand,
)
from farehouse.models.history import (
    merge_snapshot,
    build_peak_month_history,
    build_substantial_month_history,
)
from farehouse.models.queries import mart_zone_demand_summary
from farehouse.models.staging import stage_trips
from farehouse.models.trips import enrich_trips
from farehouse.operators.versions import get_versions_as_of
from farehouse.sources.literals import create_dataframe
from tests.builders import at, make_trip_filename, make_monthly_trips, raw, trip, zones
from tests.comparing import assert_same_rows, sort_rows, values


def build_monthly_demand(spark, *monthly_trips):
    return monthly_demand(
        stage_trips(raw(spark, [row for trips in monthly_trips for row in trips]))
    )


def make_demand_tiers(spark, *rows):
    return create_dataframe(
        spark, rows, "location_id bigint, trip_count bigint, demand_tier string"
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("row", "is_kept"),
    [
        (trip(fare_amount=0.0), True),
        (trip(vendorid=None, pulocationid=None, total_amount=None), True),
        (trip("2009-01-01 00:00:00"), True),
        (trip("2025-01-01 00:00:00"), True),
        (trip("2025-01-01 00:00:01"), False),
        (trip("2008-12-31 23:59:59"), False),
        (trip(fare_amount=-0.01), False),
        (trip(fare_amount=None), False),
        (trip(fare_amount=math.nan), False),
        (trip(trip_distance=0.0), False),
        (trip(trip_distance=math.inf), False),
        (trip(seconds=0), False),
        (trip("2024-11-14", filename=make_trip_filename("2024-10")), False),
        (trip(filename=make_trip_filename("latest")), False),
    ],
)
def test_staging_keeps_only_valid_rows(spark, row, is_kept):
    assert stage_trips(raw(spark, [row])).count() == is_kept


def test_deduplication_keeps_smallest_valid_row_per_key(spark):
    duplicates = [trip(passenger_count=count) for count in (None, 3, 2, 2)] + [
        trip(passenger_count=0, trip_distance=0.0)
    ]
    assert values(stage_trips(raw(spark, duplicates)), "passenger_count") == [2]


def test_deduplication_keeps_reversals_and_merges_signed_zeros(spark):
    totals = [4.0, -4.0, 0.0, -0.0, None, math.nan]
    staged_df = stage_trips(
        raw(spark, [trip(fare_amount=0.0, total_amount=total) for total in totals])
    )
    assert values(staged_df, "total_amount") == [-4.0, 0.0, 4.0, None]
    assert len(set(values(staged_df, "trip_id"))) == 4


def test_enrichment_keeps_trips_with_unmatched_zone(spark):
    enriched_df = enrich_trips(
        stage_trips(raw(spark, [trip(pulocationid=99)])), zones(spark)
    )
    assert sort_rows(
        enriched_df.select(
            "pickup_zone", "dropoff_zone", "trip_duration_minutes", "tip_pct"
        )
    ) == [(None, "Market", 10, 20.0)]


@pytest.mark.parametrize(
    ("count", "sizes"), [(8, [3, 3, 2]), (2, [1, 1, 0]), (1, [1, 0, 0])]
)
def test_remainder_is_assigned_to_lower_tiers(spark, count, sizes):
    tier_counts = Counter(
        values(
            build_monthly_demand(
                spark, make_monthly_trips("2024-01", dict.fromkeys(range(count), 1))
            ),
            "demand_tier",
        )
    )
    assert [tier_counts["Low"], tier_counts["Medium"], tier_counts["High"]] == sizes


def test_tier_ties_break_by_location_id_with_nulls_last(spark):
    demand_df = build_monthly_demand(
        spark, make_monthly_trips("2024-01", {None: 1, 7: 1, 3: 1})
    )
    assert sort_rows(demand_df.select("location_id", "demand_tier")) == [
        (3, "Low"),
        (7, "Medium"),
        (None, "High"),
    ]


def test_averages_round_half_up(spark):
    fares_and_durations = [(1.0, 60), (1.01, 60), (1.0, 120), (1.01, 300)]
    rows = [
        trip(fare_amount=fare, seconds=seconds) for fare, seconds in fares_and_durations
    ]
    assert sort_rows(
        build_monthly_demand(spark, rows).select(
            "avg_fare", "avg_trip_duration_minutes"
        )
    ) == [(1.01, 2.3)]


def test_current_month_defaults_to_earliest_peak_month(spark):
    demand_df = build_monthly_demand(
        spark,
        *(
            make_monthly_trips(f"2024-0{month}", {1: n})
            for month, n in [(1, 3), (2, 3), (3, 2)]
        ),
    )
    assert values(get_current_demand(demand_df), "month") == [at("2024-01-01")]
    assert values(get_current_demand(demand_df, by="latest"), "month") == [
        at("2024-03-01")
    ]


def test_summary_does_not_merge_zones_with_same_name(spark):
    same_name_zones_df = zones(
        spark, [(1, "North", "Park", None), (2, "North", "Park", None)]
    )
    summary_df = build_demand_summary(
        build_monthly_demand(spark, make_monthly_trips("2024-01", {1: 1, 2: 2})),
        same_name_zones_df,
    )
    assert sort_rows(summary_df.select("zone", "trip_count")) == [
        ("Park", 1),
        ("Park", 2),
    ]


def test_summary_is_sorted_by_month_then_descending_trip_count(spark, small_tables):
    sort_keys = [
        (row.month, -row.trip_count)
        for row in mart_zone_demand_summary(spark, small_tables).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_snapshot_adds_scd_version_only_for_new_zone_or_changed_tier(spark):
    first_ts = at("2024-02-01")
    second_ts = at("2024-03-01")
    history_df = merge_snapshot(
        None,
        make_demand_tiers(
            spark, (1, 5, "Low"), (2, 6, "Low"), (3, 7, "High"), (None, 1, "Low")
        ),
        first_ts,
    )
    current_df = make_demand_tiers(spark, (1, 50, "High"), (2, 9, "Low"), (4, 1, "Low"))
    merged_df = merge_snapshot(history_df, current_df, second_ts)
    assert sort_rows(
        merged_df.select("location_id", "valid_from", "valid_to", "trip_count")
    ) == [
        (1, first_ts, second_ts, 5),
        (1, second_ts, None, 50),
        (2, first_ts, None, 6),
        (3, first_ts, None, 7),
        (4, second_ts, None, 1),
    ]
    assert len(set(values(merged_df, "scd_id"))) == 5
    assert_same_rows(merge_snapshot(merged_df, current_df, second_ts), merged_df)
    assert values(
        get_versions_as_of(merged_df, [second_ts]).filter("location_id = 1"),
        "demand_tier",
    ) == ["High"]


def test_snapshot_at_same_timestamp_overwrites_previous_version(spark):
    snapshot_ts = at("2024-02-01")
    initial_df = merge_snapshot(
        None, make_demand_tiers(spark, (1, 5, "Low")), snapshot_ts
    )
    history_df = merge_snapshot(
        initial_df, make_demand_tiers(spark, (1, 9, "High")), snapshot_ts
    )
    assert sort_rows(history_df.select("demand_tier", "valid_from", "valid_to")) == [
        ("High", snapshot_ts, None)
    ]


def test_peak_and_substantial_histories_use_only_qualifying_months(spark):
    demand_df = build_monthly_demand(
        spark,
        make_monthly_trips("2024-01", {1: 2, 2: 6}),
        make_monthly_trips("2024-02", {1: 3, 2: 1}),
        make_monthly_trips("2024-03", {1: 1, 2: 2}),
        make_monthly_trips("2024-04", {1: 8, 2: 1}),
    )
    assert values(
        build_peak_month_history(demand_df).filter("location_id = 1"),
        "month(valid_from)",
    ) == [2, 5]
    assert values(
        build_substantial_month_history(demand_df).filter("location_id = 1"),
        "month(valid_from)",
    ) == [2, 3]


def test_staging_filters_and_partially_deduplicates_before_single_shuffle(
    spark, small_tables
):
    plan = get_executed_plan(inputs.load_staged_trips(spark, small_tables))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert "PushedFilters: [IsNotNull(" in pre_shuffle_plan


def test_monthly_demand_prunes_unused_columns_and_has_no_joins(spark, small_tables):
    plan = get_executed_plan(monthly_demand(inputs.trips(spark, small_tables)))
    assert "tip_amount" not in plan
    assert "Join" not in plan
