from __future__ import annotations

import math

import pytest

from farehouse.models.demand import monthly_demand
from farehouse.models.staging import (
    STAGED_COLUMNS,
    stage_archive,
    stage_trips,
    valid_rows,
)
from farehouse.plans.drops import ResumableLoad, load_file_batch
from farehouse.plans.loading import (
    backfill_trips,
    latest_pickup,
    load_new_trips,
    filter_after_watermark,
)
from farehouse.plans.warehouse import read_raw_trips
from farehouse.quality.load_audits import audit_table_completeness
from farehouse.sources.deliveries import FileBatch, write_landing_files
from farehouse.sources.schemas import TRIP_REVISIONS_SCHEMA
from farehouse.sources.stored import create_scratch_table
from tests.builders import (
    ARCHIVE_SCHEMA,
    at,
    make_trip_filename,
    raw,
    trip,
    write_parquet,
)
from tests.comparing import sort_rows, values
from tests.failures import stopped_at_write


@pytest.fixture
def table(spark):
    return create_scratch_table(spark, by_month_of="pickup_datetime")


@pytest.mark.parametrize("stray", ["2026-06-26", "2024-11-14"])
def test_pickup_outside_file_month_does_not_advance_watermark(spark, table, stray):
    october_rows = [
        trip("2024-10-30"),
        trip(stray, filename=make_trip_filename("2024-10")),
    ]
    load_new_trips(raw(spark, october_rows), table)
    load_new_trips(raw(spark, [*october_rows, trip("2024-11-01")]), table)
    assert values(table.read(), "pickup_datetime") == [
        at("2024-10-30"),
        at("2024-11-01"),
    ]


def test_late_arriving_trips_are_loaded_only_by_backfill(spark, table):
    load_new_trips(raw(spark, [trip("2024-02-10", passenger_count=5)]), table)
    source_df = raw(
        spark,
        [
            trip("2024-01-10"),
            trip("2024-02-10"),
            trip("2024-02-10", vendorid=None),
            trip("2024-02-11"),
        ],
    )
    assert load_new_trips(source_df, table).count() == 1
    assert load_new_trips(source_df, table).count() == 0
    assert values(
        audit_table_completeness(valid_rows(source_df), table.read()), "status"
    ) == ["absent", "partial"]

    assert backfill_trips(source_df, table).count() == 2
    assert backfill_trips(source_df, table).count() == 0
    assert values(table.read(), "passenger_count") == [1, 1, 1, 5]
    assert values(
        audit_table_completeness(valid_rows(source_df), table.read()), "status"
    ) == ["complete", "complete"]


def test_load_into_empty_table_applies_no_watermark(spark, table):
    load_new_trips(raw(spark, [trip(fare_amount=-1.0)]), table)
    assert table.exists() and latest_pickup(table) is None
    assert load_new_trips(raw(spark, [trip()]), table).count() == 1


def test_incremental_load_prunes_files_from_earlier_months(spark, table, tmp_path):
    write_parquet(tmp_path / make_trip_filename("2024-02"), [trip("2024-02-10")])
    load_new_trips(read_raw_trips(spark, str(tmp_path)), table)
    (tmp_path / make_trip_filename("2024-01")).write_text("corrupted on purpose")
    write_parquet(tmp_path / make_trip_filename("2024-03"), [trip("2024-03-10")])
    assert load_new_trips(read_raw_trips(spark, str(tmp_path)), table).count() == 1


def test_full_refresh_overwrites_existing_data(spark, table):
    june_batch = FileBatch(at("2024-07-01"), frozenset([make_trip_filename("2024-06")]))
    load_file_batch(
        write_landing_files(raw(spark, [trip("2024-06-01")])), june_batch, table
    )
    source_df = raw(spark, [trip("2024-01-01"), trip("2025-01-20")])
    load_new_trips(source_df, table, at("2025-02-01"), full_refresh=True)
    assert values(table.read(), "pickup_datetime") == [
        at("2024-01-01"),
        at("2025-01-20"),
    ]
    assert table.read().columns == list(STAGED_COLUMNS)


@pytest.mark.parametrize("stop", [1, 2, 3, 4, 5, 6])
def test_resumed_load_produces_same_log_after_failure_at_any_write(spark, table, stop):
    late_file = f"late/{make_trip_filename('2024-01')}"
    rows = [trip("2024-01-10"), trip("2024-01-10"), trip("2024-02-01")]
    rows += [
        trip("2024-01-05", filename=late_file),
        trip("2024-01-20", filename=late_file),
    ]
    batches = [
        FileBatch(at("2024-02-05"), frozenset([make_trip_filename("2024-01")])),
        FileBatch(
            at("2024-03-05"), frozenset([make_trip_filename("2024-02"), late_file])
        ),
        FileBatch(at("2024-04-05"), frozenset([make_trip_filename("2024-03")])),
    ]
    landing = write_landing_files(raw(spark, rows))
    log = create_scratch_table(spark)
    with stopped_at_write(stop):
        ResumableLoad(landing, table, log).run(batches)
    ResumableLoad(landing, table, log).run(batches)
    assert sort_rows(log.read()) == [
        (at("2024-02-05"), 1, 2, 1, 1, at("2024-01-10")),
        (at("2024-03-05"), 2, 3, 2, 3, at("2024-02-01")),
        (at("2024-04-05"), 1, 0, 0, 3, at("2024-02-01")),
    ]
    assert table.read().count() == 3


def test_table_schema_evolves_to_match_source(spark, table):
    passenger_counts = [2.0, 1.5, math.nan, 2.0**63]
    old_rows = [
        trip(f"2023-12-0{day + 1}", passenger_count=count, booking_fee=1.0)
        for day, count in enumerate(passenger_counts)
    ]
    old_ids = values(
        table.replace(
            stage_archive(raw(spark, [*old_rows, trip(vendorid=2**40)], ARCHIVE_SCHEMA))
        ),
        "trip_id",
    )
    new_df = raw(
        spark, [trip("2024-01-09"), trip("2024-01-11", congestion_surcharge=2.5)]
    )
    with stopped_at_write(1):
        load_new_trips(new_df, table, narrow_types=True)
    assert values(table.read(), "booking_fee") == [1.0, 1.0, 1.0, 1.0, None]

    load_new_trips(new_df, table, narrow_types=True)
    stored_df = table.read()
    assert stored_df.dtypes == stage_trips(new_df).dtypes
    assert set(old_ids) < set(values(stored_df, "trip_id"))
    converted_df = stored_df.select(
        "pickup_datetime", "vendor_id", "passenger_count", "congestion_surcharge"
    )
    assert [row[1:] for row in sort_rows(converted_df)] == [
        (1, 2, None),
        *3 * [(1, None, None)],
        (None, 1, None),
        (1, 1, 2.5),
    ]


def test_batches_with_different_schemas_load_without_data_loss(spark, table):
    archive_df = raw(spark, [trip("2023-12-01", passenger_count=1.5)], ARCHIVE_SCHEMA)
    landing = write_landing_files(
        archive_df,
        raw(spark, [trip("2023-11-01"), trip("2024-01-01", passenger_count=2)]),
    )
    for month in ("2023-11", "2023-12", "2024-01"):
        load_file_batch(
            landing,
            FileBatch(at(f"{month}-28"), frozenset([make_trip_filename(month)])),
            table,
        )
    assert values(table.read(), "passenger_count") == [1.0, 1.5, 2.0]


def test_validation_codegen_stays_below_jit_method_size_limit(spark, tmp_path):
    """The JVM does not JIT-compile methods over 8000 bytes, so exceeding the limit makes the scan five times slower."""
    write_parquet(tmp_path / make_trip_filename("2024-01"), [trip()])
    valid_df = valid_rows(
        filter_after_watermark(read_raw_trips(spark, str(tmp_path)), at("2024-01-01"))
    )
    stage = valid_df._jdf.queryExecution().debug().codegenToSeq().head()
    assert stage._3().maxMethodCodeSize() < 8000
