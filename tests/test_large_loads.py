from __future__ import annotations

from farehouse.models.staging import (
    select_staging_columns,
    split_and_deduplicate_trips,
    stage_trips,
    valid_rows,
)
from farehouse.operators.sizing import BROADCAST_ROWS_SETTING
from farehouse.plans.loading import load_new_trips, filter_after_watermark
from farehouse.plans.warehouse import read_raw_trips
from farehouse.scratch import materialized
from farehouse.session import clone_session
from farehouse.sources.stored import create_scratch_table
from tests.builders import (
    at,
    make_trip_filename,
    generate_raw_trips,
    raw,
    trip,
    write_parquet,
)
from tests.comparing import assert_same_rows
from tests.costs import measured

DUPLICATE_TRIPS = [
    trip(vendorid=None, total_amount=0.0, passenger_count=3),
    trip(vendorid=None, total_amount=-0.0, passenger_count=2),
    trip(vendorid=None, total_amount=0.0, passenger_count=None),
]


def test_large_full_refresh_shuffles_only_fingerprints_and_duplicates(spark, tmp_path):
    session = clone_session(spark, {BROADCAST_ROWS_SETTING: "100"})
    raw_df = materialized(
        generate_raw_trips(session, 110_000)
        .union(raw(session, DUPLICATE_TRIPS))
        .coalesce(1)
    )
    table = create_scratch_table(session, by_month_of="pickup_datetime")
    with measured(spark, tmp_path / "log") as metrics:
        load_new_trips(raw_df, table, full_refresh=True)
    assert metrics.shuffled_bytes < 20 * 110_000
    assert sum(table.data_files("2024-01").values()) < 36 * 110_000
    assert (
        table.read().count()
        == table.read().intersect(stage_trips(raw_df)).count()
        == 110_001
    )


def test_fragmented_input_is_repartitioned_to_avoid_small_files(spark):
    session = clone_session(spark, {BROADCAST_ROWS_SETTING: "100"})
    raw_df = materialized(
        generate_raw_trips(session, 500, tasks=4).union(raw(session, DUPLICATE_TRIPS))
    )
    table = create_scratch_table(session, by_month_of="pickup_datetime")
    assert_same_rows(load_new_trips(raw_df, table), stage_trips(raw_df))
    assert len(table.data_files("2024-01")) == 1


def test_cloned_session_inherits_filesystem_config(spark):
    cloned_session = clone_session(
        clone_session(spark, {"fs.example.region": "north"}), {}
    )
    assert cloned_session.conf.get("fs.example.region", None) == "north"


def test_shuffle_free_staging_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path
):
    session = clone_session(
        spark, {BROADCAST_ROWS_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    )
    write_parquet(tmp_path / make_trip_filename("2024-01"), DUPLICATE_TRIPS)
    unique_df, _ = split_and_deduplicate_trips(
        valid_rows(
            filter_after_watermark(
                read_raw_trips(session, str(tmp_path)), at("2024-01-01")
            )
        )
    )
    stages = (
        select_staging_columns(unique_df)._jdf.queryExecution().debug().codegenToSeq()
    )
    assert (
        max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        < 8000
    )
