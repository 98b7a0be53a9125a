from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations

import pytest

from farehouse.models import inputs
from farehouse.models.staging import stage_trips, valid_rows
from farehouse.quality.near_duplicates import BLOCKING_KEY, find_near_duplicate_groups
from tests.builders import at, generate_raw_trips, raw, trip
from tests.comparing import assert_same_rows, values
from tests.costs import measured


def compute_reference_groups(staged_df) -> list[tuple]:
    blocks = {}
    for row in staged_df.collect():
        blocks.setdefault(tuple(row[column] for column in BLOCKING_KEY), []).append(row)
    groups = {row: {row} for rows in blocks.values() for row in rows}
    for left, right in (
        pair for rows in blocks.values() for pair in combinations(rows, 2)
    ):
        time_diffs = (
            abs(left[column] - right[column])
            for column in ("pickup_datetime", "dropoff_datetime")
        )
        if max(time_diffs) <= timedelta(seconds=60):
            merged_group = groups[left] | groups[right]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (
            row.trip_id,
            row.pickup_datetime,
            min(group, key=lambda member: member[2:4]).trip_id,
            len(group),
        )
        for row, group in groups.items()
        if len(group) > 1
    ]


@pytest.mark.parametrize(
    ("pickup_shift", "dropoff_shift", "is_linked"),
    [
        (60, 60, True),
        (60, -60, True),
        (0, 60, True),
        (60, 0, True),
        (60.000001, 0, False),
        (1, -60.000001, False),
    ],
)
def test_time_tolerance_is_inclusive(spark, pickup_shift, dropoff_shift, is_linked):
    start = at("2024-01-31 23:59:30.5")
    rows = [
        trip(start),
        trip(start),
        trip(
            start + timedelta(seconds=pickup_shift), 600 + dropoff_shift - pickup_shift
        ),
    ]
    assert (
        find_near_duplicate_groups(valid_rows(raw(spark, rows))).count()
        == 2 * is_linked
    )


def test_dense_trip_groups_match_pairwise_reference(spark, either_size):
    rng = random.Random(3)
    rows = [
        trip(
            at("2024-03-31 23:50")
            + timedelta(
                seconds=5 * rng.randrange(240), microseconds=rng.choice([0, 1])
            ),
            5 * rng.randrange(1, 240),
            vendorid=rng.choice([1, None]),
            total_amount=rng.choice([0.0, -0.0, None]),
        )
        for _ in range(1400)
    ]
    expected = compute_reference_groups(stage_trips(raw(spark, rows)))
    assert len({size for *_, size in expected}) > 10
    assert_same_rows(find_near_duplicate_groups(valid_rows(raw(spark, rows))), expected)


def test_long_chain_of_transitive_matches_forms_one_group(spark, either_size):
    rows = [
        trip(at("2024-01-31 20:00:00") + timedelta(seconds=60 * i)) for i in range(600)
    ]
    assert (
        values(find_near_duplicate_groups(valid_rows(raw(spark, rows))), "group_size")
        == [600] * 600
    )


def test_supplied_trip_groups_match_pairwise_reference(spark, medium_tables):
    expected = compute_reference_groups(inputs.load_staged_trips(spark, medium_tables))
    assert_same_rows(
        find_near_duplicate_groups(inputs.load_valid_trips(spark, medium_tables)),
        expected,
    )


def test_candidate_filtering_shuffles_about_one_row_per_trip(spark, tmp_path):
    with measured(spark, tmp_path / "log") as metrics:
        assert (
            find_near_duplicate_groups(
                valid_rows(generate_raw_trips(spark, 10_000, seconds_apart=61, tasks=2))
            ).count()
            == 0
        )
    assert 10_000 < metrics.shuffled_rows < 12_500
