from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from farehouse.operators.sampling import sample_smallest_ids_per_period
from farehouse.reports import queries
from farehouse.specs import render_spec
from tests.awkward import write_edge_case_tables
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, large_tables, tmp_path):
    return (
        large_tables
        if request.param == "supplied"
        else write_edge_case_tables(tmp_path)
    )


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    observed = defaultdict(list)
    sql = f"SELECT file_month, fare_amount, trip_distance, minutes FROM ({render_spec('trips')})"
    for month, *measures in fetch_sql_rows(sql, data_dir):
        for measure, value in zip(
            ("fare", "distance", "minutes"), measures, strict=True
        ):
            observed[month, measure].append(value)
            observed["all", measure].append(value)
    estimates = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(observed)
    for period, measure, pct, trip_count, estimate in estimates:
        sorted_values = observed[period, measure]
        sorted_values.sort()
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.001 * trip_count + 1
        assert trip_count == len(sorted_values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= trip_count * pct / 100 <= max_rank + tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT
            period, count(*), count(DISTINCT trip_id), count(DISTINCT pickup_location_id || ' ' || dropoff_location_id)
        FROM (
            SELECT *, unnest([file_month, year(pickup_datetime) || '-Q' || quarter(pickup_datetime), 'all']) AS period
            FROM ({render_spec("valid_rows")})
        )
        GROUP BY period"""
    exact = {period: counts for period, *counts in fetch_sql_rows(sql, data_dir)}
    estimated = {
        period: counts
        for period, *counts in queries.approx_distinct_trips(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert estimated[period] == [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]


def test_sample_is_exact_when_initial_threshold_is_too_low(spark, either_size):
    df = spark.range(6000).selectExpr(
        "if(id < 5, 'few', 'many') AS kind",
        "id % 2000 AS key",
        "md5(string(key)) AS id",
    )
    ranked_df = df.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY kind ORDER BY id) AS position"
    )
    sample_df = sample_smallest_ids_per_period(df, "kind", "id", 20, margin=0.01)
    assert_same_rows(sample_df, ranked_df.filter("position <= 20").drop("position"))
    assert_same_rows(
        sample_smallest_ids_per_period(sample_df, "kind", "id", 20), sample_df
    )
