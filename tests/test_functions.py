from __future__ import annotations

import hashlib
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from farehouse.functions import amounts, clock
from farehouse.functions.file_names import file_month, month_in_name
from farehouse.functions.keys import fingerprint, surrogate_key
from farehouse.models.dimensions import build_date_dimension
from farehouse.sources.literals import create_dataframe
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def format_timestamp_literal(text: str) -> str:
    return f"timestamp_ntz'{text}'"


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2024-01-01 10:00:50", "2024-01-01 10:02:10", 2, 80),
        ("2024-01-01 10:00:01", "2024-01-01 10:00:59", 0, 58),
        ("2024-01-01 10:00:59.9", "2024-01-01 10:01:00.1", 1, 0),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 120, 7200),
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00", 120, 7200),
    ],
)
def test_durations_use_wall_clock_time(evaluate, start, end, minutes, seconds):
    assert (
        evaluate(
            clock.count_minute_boundaries(
                format_timestamp_literal(start), format_timestamp_literal(end)
            )
        )
        == minutes
    )
    assert (
        evaluate(
            clock.seconds_elapsed(
                format_timestamp_literal(start), format_timestamp_literal(end)
            )
        )
        == seconds
    )


def test_time_bucket_preserves_hour_in_dst_gap(spark):
    hour_df = spark.range(1).select(
        clock.time_bucket_index(
            format_timestamp_literal("2024-03-10 02:30:00"), clock.SECONDS_PER_HOUR
        ).alias("hour")
    )
    assert hour_df.select(
        clock.time_bucket_start("hour", clock.SECONDS_PER_HOUR)
    ).first()[0] == at("2024-03-10 02:00:00")


def test_month_functions_at_year_boundary(evaluate):
    year_end = format_timestamp_literal("2024-12-31 23:59:59.999999")
    assert evaluate(clock.year_month(year_end)) == "2024-12"
    assert evaluate(clock.month_start(year_end)) == at("2024-12-01")
    assert evaluate(clock.next_month_start(year_end)) == at("2025-01-01")
    assert evaluate(clock.within_months(year_end, ["2024-01", "2024-12"]))
    assert not evaluate(
        clock.within_months(format_timestamp_literal("2025-01-01"), ["2024-12"])
    )
    assert not evaluate(clock.within_months(year_end, []))


@pytest.mark.parametrize(
    ("value", "rounded"), [(1.005, 1.0), (0.285, 0.28), (2.675, 2.68), (-0.125, -0.13)]
)
def test_rounding_uses_scaled_double(evaluate, value, rounded):
    assert evaluate(amounts.round_scaled(f"{value}D", 2)) == rounded


@pytest.mark.parametrize(
    ("tip", "fare", "percent"),
    [
        ("1D", "3D", 33.3),
        ("-1D", "16D", -6.3),
        ("30D", "10D", 300.0),
        ("4D", "0D", None),
        ("NULL", "5D", None),
    ],
)
def test_tip_percent(evaluate, tip, fare, percent):
    assert evaluate(amounts.tip_percent(tip, fare)) == percent


def test_sum_amount_is_exact_regardless_of_partitioning(spark):
    cents = random.Random(1).choices(range(-5_000, 9_000_000), k=5000)
    df = create_dataframe(
        spark,
        [(value / 100,) for value in cents] + [(None,), (0.004,), (0.002,)],
        "amount double",
    )
    totals = {
        df.repartition(num_partitions).agg(amounts.sum_amount("amount")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {(sum(cents) + 1) / 100}


def test_surrogate_key_uses_dbt_null_placeholder(evaluate):
    hash_input = "2-2024-03-01 08:05:00.25-_dbt_utils_surrogate_key_null_--4.0"
    key = surrogate_key(
        "2", format_timestamp_literal("2024-03-01 08:05:00.250"), "NULL", "-4D"
    )
    assert evaluate(key) == hashlib.md5(hash_input.encode()).hexdigest()


def test_fingerprint_depends_on_null_position(evaluate):
    assert evaluate(
        fingerprint("1L", "bigint(NULL)") != fingerprint("bigint(NULL)", "1L")
    )


@pytest.mark.parametrize(
    ("name", "month"),
    [
        ("drops/2024-02-06/yellow_tripdata_2024-01.parquet", "2024-01"),
        ("yellow_tripdata_2024-01.parquet/yellow_tripdata_2024-02.parquet", "2024-01"),
        ("yellow_tripdata_2024-06_copy.parquet", None),
        ("YELLOW_tripdata_2024-01.parquet", None),
        ("yellow_tripdata_２０２４-01.parquet", None),
    ],
)
def test_file_month(spark, name, month):
    assert (
        spark.range(1)
        .select(lit(name).alias("name"))
        .select(file_month("name"))
        .first()[0]
        == month
    )
    assert month_in_name(name) == month


def test_date_dimension_excludes_end_date(spark):
    days = build_date_dimension(spark).orderBy("date_day").collect()
    assert len(days) == 1095
    assert tuple(days[0]) == (date(2023, 1, 1), 2023, 1, 1, "Sunday", True)
    assert tuple(days[-1]) == (date(2025, 12, 30), 2025, 12, 30, "Tuesday", False)
    assert sum(day.is_weekend for day in days) == 313
