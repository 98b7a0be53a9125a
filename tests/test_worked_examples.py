"""Test reports and audits against hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from farehouse.functions.amounts import sum_of_cents
from farehouse.models.demand import monthly_demand
from farehouse.models.history import build_peak_month_history
from farehouse.models.staging import stage_trips, valid_rows, rename_to_staging
from farehouse.quality import duplicates, findings, load_audits, monitors, raw_audits
from farehouse.reports import growth, revenue, routes, tiers
from farehouse.scratch import eager_checkpoint
from farehouse.sources.literals import create_dataframe
from farehouse.sources.schemas import TRIP_LISTING_SCHEMA, TRIP_REVISIONS_SCHEMA
from tests.builders import at, make_trip_filename, make_monthly_trips, raw, trip, zones
from tests.comparing import assert_same_rows

# Demand tiers by month: zone 1 is Low, Medium, Low; zone 2 is Medium, Low, High;
# zone 3 is High, High, Medium; zone 4 is Low (March only).
MONTHLY_PICKUPS_BY_ZONE = {
    "2024-01": {1: 1, 2: 2, 3: 3},
    "2024-02": {1: 3, 2: 1, 3: 3},
    "2024-03": {1: 1, 2: 5, 3: 2, 4: 1},
}
JANUARY = make_trip_filename("2024-01")
LATE_JANUARY = f"late/{make_trip_filename('2024-01')}"


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        row
        for month, pickups in MONTHLY_PICKUPS_BY_ZONE.items()
        for row in make_monthly_trips(month, pickups)
    ]
    return eager_checkpoint(stage_trips(raw(spark, rows)))


@pytest.fixture(scope="module")
def demand(trips):
    return eager_checkpoint(monthly_demand(trips))


@pytest.fixture(scope="module")
def history(demand):
    return eager_checkpoint(build_peak_month_history(demand))


def test_summary_metrics(trips):
    assert_same_rows(
        tiers.compute_summary_metrics(trips),
        [(22, date(2024, 1, 2), date(2024, 3, 2), 3, 4, 9, 4)],
    )


def test_stability(history):
    assert_same_rows(
        tiers.summarize_stability(history),
        [("stable", 1, 1, 25.0), ("changed", 3, 8, 75.0)],
    )


def test_net_drift(history):
    expected = [
        ("Low", "Low", 2, "none"),
        ("Medium", "High", 1, "up"),
        ("High", "Medium", 1, "down"),
    ]
    assert_same_rows(tiers.compute_net_drift(history), expected)


def test_most_changed_zones_break_ties_by_id(spark, history):
    assert_same_rows(
        tiers.find_most_changed_zones(history, zones(spark), top=2),
        [
            (1, 1, "Harbour", "North", 2, "Low -> Medium -> Low"),
            (2, 2, "Market", "North", 2, "Medium -> Low -> High"),
        ],
    )


def test_tier_change_classification(history):
    assert_same_rows(
        tiers.classify_tier_changes(history),
        [
            (1, "Low", "Low", 1, 1, "oscillating"),
            (2, "Medium", "High", 1, 1, "oscillating"),
            (3, "High", "Medium", 0, 1, "falling"),
            (4, "Low", "Low", 0, 0, "stable"),
        ],
    )


def test_sensitivity_to_tracked_columns(demand):
    sensitivity_df = tiers.compute_tracking_sensitivity(demand).selectExpr(
        "month(month)", "column_set", "compared_zones", "changed_zones"
    )
    assert_same_rows(
        sensitivity_df,
        [
            (month, column_set, 3, month)
            for month in (2, 3)
            for column_set in tiers.TRACKED_COLUMN_SETS
        ],
    )


def test_transitions(demand):
    assert_same_rows(
        tiers.count_transitions(demand),
        [
            ("Low", "Medium", 1, 0.5),
            ("Low", "High", 1, 0.5),
            ("Medium", "Low", 2, 1.0),
            ("High", "High", 1, 0.5),
            ("High", "Medium", 1, 0.5),
        ],
    )


def test_monthly_revenue_rollup_and_borough_matrix(spark, trips):
    january_df = trips.filter("month(pickup_datetime) = 1")
    assert_same_rows(
        revenue.build_revenue_rollup(january_df, zones(spark))
        .filter("grain != 'zone'")
        .select("grain", "borough", "tips", "revenue"),
        [
            ("all", None, 12.0, 81.0),
            ("month", None, 12.0, 81.0),
            ("borough", "North", 6.0, 40.5),
            ("borough", "South", 6.0, 40.5),
        ],
    )
    assert_same_rows(
        routes.build_borough_matrix(january_df, zones(spark)).drop("month"),
        [
            ("North", "North", 3, 40.5, 10.0, 1.0),
            ("South", "North", 3, 40.5, 10.0, 1.0),
        ],
    )


def test_sum_of_cents_avoids_precision_loss_and_overflow(spark):
    cents_df = create_dataframe(
        spark, [(2.0**53,), (1.0,), (1.0,), (1.0,), (-(2.0**53),)], "cents double"
    ).coalesce(1)
    assert cents_df.agg(sum_of_cents("cents")).first()[0] == 3
    assert spark.range(20).agg(sum_of_cents("9e17")).first()[0] == 1.8e19


def test_rejections_per_rule(spark):
    rows = [
        trip(),
        trip(fare_amount=-1.0),
        trip(fare_amount=None, trip_distance=0.0),
        trip(filename="unnamed"),
    ]
    assert_same_rows(
        raw_audits.count_rejections_per_rule(raw(spark, rows)),
        [
            ("fare", 2, 1, 4, 0.5),
            ("distance", 1, 0, 4, 0.25),
            ("time_order", 0, 0, 4, 0.0),
            ("date_bounds", 0, 0, 4, 0.0),
            ("file_month", 1, 1, 4, 0.25),
            ("any", 3, 2, 4, 0.75),
        ],
    )


def test_out_of_month_rows_per_file(spark):
    rows = [
        trip(pickup, filename=JANUARY)
        for pickup in ("2023-12-31", "2024-01-31", "2024-02-02")
    ]
    assert_same_rows(
        raw_audits.summarize_out_of_month_rows(
            raw(spark, [*rows, trip(tpep_pickup_datetime=None)])
        ),
        [(JANUARY, "2024-01", 4, 1, 1, 1, at("2024-01-31"), at("2024-02-02"), 172_800)],
    )


def test_reversed_charges_exact_duplicates_and_file_overlap(spark):
    rows = [
        trip(),
        trip(filename=LATE_JANUARY),
        trip(passenger_count=2),
        trip(total_amount=-13.5),
        trip(total_amount=-9.0),
    ]
    renamed_df = rename_to_staging(raw(spark, rows))
    assert_same_rows(
        duplicates.find_reversed_charges(renamed_df).select(
            "amount", "charge_rows", "reversal_rows"
        ),
        [(13.5, 3, 1)],
    )
    assert_same_rows(
        duplicates.find_exact_duplicates(renamed_df).select(
            "passenger_count", "copies", "files"
        ),
        [(1, 2, 2)],
    )
    assert_same_rows(
        duplicates.summarize_file_overlap(renamed_df),
        [(JANUARY, 4, 3, 1, 2), (LATE_JANUARY, 1, 1, 1, 0)],
    )


def test_finds_missing_required_values_and_unknown_zones(spark):
    valid_df = valid_rows(
        raw(
            spark,
            [trip(), *2 * [trip(vendorid=None, pulocationid=None, dolocationid=99)]],
        )
    )
    assert_same_rows(
        findings.find_missing_required_values(valid_df).select("column_name"),
        [("vendor_id",), ("pickup_location_id",)],
    )
    assert_same_rows(
        findings.find_unknown_zones(valid_df, zones(spark)).select(
            "column_name", "location_id"
        ),
        [("dropoff_location_id", 99)],
    )


def test_dropped_refunds(spark):
    refund = {"fare_amount": -10.0, "total_amount": -13.5}
    rows = [
        trip(),
        trip(**refund),
        trip(**refund),
        trip("2024-01-11", **refund),
        trip("2024-01-12"),
    ]
    assert_same_rows(
        raw_audits.summarize_dropped_refunds(raw(spark, rows)),
        [(at("2024-01-01"), 2, 1, 13.5)],
    )


def test_missed_trips_by_lookback(spark):
    late_rows = [
        trip(pickup, filename=LATE_JANUARY)
        for pickup in ("2024-01-17", "2024-01-19 12:00", "2024-01-20", "2024-01-21")
    ]
    listing_df = create_dataframe(
        spark,
        [(JANUARY, at("2024-02-01")), (LATE_JANUARY, at("2024-03-01"))],
        TRIP_LISTING_SCHEMA,
    )
    recovered_df = load_audits.count_missed_trips_by_lookback(
        valid_rows(raw(spark, [trip("2024-01-20"), *late_rows])), listing_df
    )
    assert_same_rows(recovered_df, [(1, 1, 13.5, 0.5), (4, 1, 13.5, 1.0)])


def test_monthly_growth_includes_months_without_pickups(trips):
    january, february, march = (at(f"{month}-01") for month in MONTHLY_PICKUPS_BY_ZONE)
    assert_same_rows(
        growth.compute_monthly_growth(trips),
        [
            (1, january, 1, None, None, 1, 3),
            (1, february, 3, 1, 2.0, 4, 1),
            (1, march, 1, 3, -2 / 3, 5, 3),
            (2, january, 2, None, None, 2, 2),
            (2, february, 1, 2, -0.5, 3, 3),
            (2, march, 5, 1, 4.0, 8, 1),
            (3, january, 3, None, None, 3, 1),
            (3, february, 3, 3, 0.0, 6, 1),
            (3, march, 2, 3, -1 / 3, 8, 2),
            (4, january, 0, None, None, 0, 4),
            (4, february, 0, 0, None, 0, 4),
            (4, march, 1, 0, None, 1, 3),
        ],
    )


def test_share_trends(spark):
    rows = make_monthly_trips("2024-01", {1: 2, 2: 18, 3: 20}) + make_monthly_trips(
        "2024-02", {1: 18, 2: 2, 3: 20}
    )
    # With two months, this reduces to a two-proportion z-test: 5% vs. 45% of 40 trips each, 25% pooled.
    z_score = 0.4 / math.sqrt(0.25 * 0.75 * (1 / 40 + 1 / 40))
    assert_same_rows(
        growth.compute_share_trends(
            eager_checkpoint(monthly_demand(stage_trips(raw(spark, rows))))
        ),
        [
            (1, 20, 0.4, z_score, "rising"),
            (2, 20, -0.4, -z_score, "falling"),
            (3, 40, 0.0, 0.0, "steady"),
        ],
    )


def test_vendor_volume_uses_same_weekday_baseline(spark):
    monday_trip_counts = [4, 6, 8, 20, 3, 15, 23]
    rows = [
        trip(at("2024-01-01") + timedelta(weeks=week, minutes=minute))
        for week, count in enumerate(monday_trip_counts)
        for minute in range(count)
    ]
    daily_volumes = monitors.detect_vendor_volume_anomalies(
        stage_trips(raw(spark, rows))
    ).collect()
    assert len(daily_volumes) == 43
    assert_same_rows(
        [row for row in daily_volumes if row.status != "unjudged"],
        [
            (1, date(2024, 1, 29), 3, 7.0, "low"),
            (1, date(2024, 2, 5), 15, 7.0, "high"),
            (1, date(2024, 2, 12), 23, 11.5, "normal"),
        ],
    )


def test_drift_is_measured_between_adjacent_months_only(spark):
    rows = [
        trip("2024-01-10"),
        trip("2024-02-10", fare_amount=500.0),
        trip("2024-04-10"),
    ]
    # Population stability index (PSI): two fare bins swap smoothed proportions of 1.5/11.5 and 0.5/11.5.
    expected_psi = {"fare": 2 * math.log(3) / 11.5, "distance": 0.0, "minutes": 0.0}
    assert_same_rows(
        monitors.compute_distribution_drift(stage_trips(raw(spark, rows))),
        [
            (at("2024-02-01"), measure, 1, 1, psi)
            for measure, psi in expected_psi.items()
        ],
    )


def test_fare_outliers_exclude_iqr_boundary_values_and_low_volume_routes(spark):
    fares = [3.99, 4.0, 10.0, 10.0, 10.0, 11.0, 12.0, 12.0, 12.0, 12.0, 18.0, 18.01]
    rows = [trip(seconds=600 + i, fare_amount=fare) for i, fare in enumerate(fares)]
    low_volume_rows = [row | {"dolocationid": 3} for row in rows[3:]]
    outliers_df = monitors.find_fare_outliers(
        valid_rows(raw(spark, [*rows, rows[-1], *low_volume_rows]))
    )
    assert_same_rows(
        outliers_df.drop("trip_id"),
        [(1, 2, 3.99, 12, 10.0, 12.0, "low"), (1, 2, 18.01, 12, 10.0, 12.0, "high")],
    )
