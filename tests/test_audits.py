"""Scale and edge cases not covered by the datasets in `test_queries`."""

from __future__ import annotations

import random
from datetime import date, timedelta

from farehouse.models.staging import stage_trips
from farehouse.operators.sizing import BROADCAST_ROWS_SETTING, join_summary
from farehouse.quality.queries import watermark_guard_comparison
from farehouse.quality.raw_audits import quarantine
from farehouse.reports.rhythms import compute_daily_peak_concurrency
from farehouse.session import clone_session
from farehouse.sources.stored import create_scratch_table
from farehouse.specs import render_spec
from tests.builders import at, make_trip_filename, raw, trip, write_source_tables
from tests.comparing import assert_same_rows, sort_rows, fetch_sql_rows, values


def test_watermark_guard_comparison_matches_spec_for_many_batches(spark, tmp_path):
    rng = random.Random(5)
    files = [
        (f"{day}/{make_trip_filename('2024-01')}", at("2024-02-01") + timedelta(day))
        for day in range(140)
    ]
    rows = [
        trip(at("2024-01-01") + timedelta(hours=6 * rng.randint(0, day)), filename=name)
        for day, (name, _) in enumerate(files)
        for _ in range(5)
    ]
    data_dir = write_source_tables(tmp_path, rows, files)
    assert_same_rows(
        watermark_guard_comparison(spark, data_dir),
        fetch_sql_rows(render_spec("watermark_guard_comparison"), data_dir),
    )


def test_quarantine_splits_input_and_is_idempotent(spark):
    raw_df = raw(
        spark,
        [
            trip(),
            trip(),
            trip(fare_amount=None, seconds=-1),
            trip(filename="other.parquet"),
        ],
    )
    accepted = create_scratch_table(spark)
    rejected = create_scratch_table(spark)
    for _ in range(2):
        quarantine(raw_df, accepted, rejected)
    assert values(rejected.read(), "reasons") == ["fare,time_order", "file_month"]
    assert_same_rows(accepted.read().union(rejected.read().drop("reasons")), raw_df)


def test_peak_concurrency_treats_dropoff_time_as_exclusive(spark):
    rows = [
        trip("2024-01-01 23:00", 49 * 3600),
        trip("2024-01-03 08:00", 3600),
        trip("2024-01-03 09:00", 3600),
    ]
    assert sort_rows(compute_daily_peak_concurrency(stage_trips(raw(spark, rows)))) == [
        (date(2024, 1, 1), 1, at("2024-01-01 23:00"), 0),
        (date(2024, 1, 2), 1, at("2024-01-02 00:00"), 1),
        (date(2024, 1, 3), 2, at("2024-01-03 08:00"), 1),
    ]


def test_skewed_key_stays_distributed_when_summary_exceeds_broadcast_limit(spark):
    no_optimizations_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = clone_session(
        spark, no_optimizations_conf | {BROADCAST_ROWS_SETTING: "10"}
    )
    skewed_df = session.range(0, 3000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, -1, id div 3) AS key"
    )
    joined_df = join_summary(
        skewed_df,
        skewed_df.groupBy("key").count().filter("key != 7"),
        ["key"],
        "count",
        "left",
    )
    assert sort_rows(joined_df.groupBy("count").agg({"*": "count"})) == [
        (2, 1998),
        (1000, 1000),
        (None, 2),
    ]
    partition_ids = [
        row.task
        for row in joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
        if row.key == -1
    ]
    assert len(set(partition_ids)) == 10
