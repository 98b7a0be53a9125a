from __future__ import annotations

from collections import Counter
from operator import methodcaller

import pytest

from farehouse.__main__ import main
from farehouse.models.staging import stage_trips
from farehouse.models.trips import build_trip_facts
from farehouse.plans.derived import MonthlyDerivedTable
from farehouse.plans.loading import backfill_trips
from farehouse.plans.warehouse import (
    ZONE_FILE,
    BuildOptions,
    Warehouse,
    build_warehouse,
)
from farehouse.quality import checks
from farehouse.quality.suite import warehouse_checks
from farehouse.sources.literals import create_dataframe
from farehouse.sources.schemas import build_schema
from farehouse.sources.stored import create_scratch_table
from tests.builders import (
    ARCHIVE_SCHEMA,
    ZONES,
    at,
    make_trip_filename,
    make_monthly_trips,
    raw,
    trip,
    write_parquet,
    zone_lookup,
)
from tests.comparing import values
from tests.failures import in_another_run
from tests.plans import recorded_plans

JANUARY_TRIPS = make_monthly_trips("2024-01", {1: 1, 2: 2, 3: 3})
JULY_TRIPS = make_monthly_trips("2024-07", {1: 4, 2: 2, 3: 1})


@pytest.fixture
def raw_folder(tmp_path):
    folder = tmp_path / "raw"
    write_parquet(
        folder / make_trip_filename("2024-01"),
        [*JANUARY_TRIPS, JANUARY_TRIPS[0], trip(fare_amount=-10.0)],
    )
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        *(",".join(map(str, zone)) for zone in ZONES),
    ]
    (folder / ZONE_FILE).write_text("\r\n".join(lines))
    return folder


def test_backfill_propagates_to_views_and_fact_table(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path), zone_lookup(spark))
    warehouse.update(raw(spark, JULY_TRIPS), BuildOptions(at("2024-08-01")))
    backfill_trips(
        raw(spark, [*JANUARY_TRIPS, trip("2024-07-01")]), warehouse.table("stg_trips")
    )
    assert sum(values(warehouse.read("int_zone_monthly_demand"), "trip_count")) == 14
    warehouse.update(
        raw(spark, []), BuildOptions(at("2024-09-01"), models=["fct_trips"])
    )
    assert warehouse.read("fct_trips").count() == 14


def test_incremental_build_with_check_since_skips_earlier_partitions(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path), zone_lookup(spark))
    warehouse.update(
        raw(spark, JANUARY_TRIPS + JULY_TRIPS), BuildOptions(at("2024-08-01"))
    )
    for january_file in tmp_path.glob("*_trips/*2024-01/*.parquet"):
        january_file.write_text("corrupted on purpose")
    august_df = raw(spark, [trip("2024-08-01", vendorid=9)])
    build = warehouse.build(
        august_df, BuildOptions(at("2024-09-01"), check_since=at("2024-08-01"))
    )
    assert build.status("stg_trips") == "warn"
    assert sum(values(warehouse.read("mart_zone_demand_summary"), "trip_count")) == 14
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.check(["stg_trips"])


def test_derived_table_is_rebuilt_on_schema_change(spark):
    source, target = (
        create_scratch_table(spark, by_month_of="pickup_datetime") for _ in range(2)
    )
    source.replace(stage_trips(raw(spark, JANUARY_TRIPS)))
    for column in ("vendor_id", "fare_amount"):
        MonthlyDerivedTable(
            source, methodcaller("select", "pickup_datetime", column), target
        ).refresh()
    assert values(target.read(), "fare_amount") == [10.0] * len(JANUARY_TRIPS)


def test_build_accepts_legacy_schemas_and_ignores_unrelated_files(
    spark, raw_folder, tmp_path
):
    legacy_schema = build_schema(
        *(field for field in ARCHIVE_SCHEMA if field.name != "filename")
    )
    write_parquet(
        raw_folder / make_trip_filename("2023-12"),
        [trip("2023-12-01", passenger_count=2.5)],
        legacy_schema,
    )
    write_parquet(raw_folder / f"{make_trip_filename('2024-07')}.bak", JULY_TRIPS)
    (raw_folder / f"{make_trip_filename('2024-01')}.md5").write_text(
        "a made-up checksum"
    )
    build = build_warehouse(
        spark, str(raw_folder), f"{tmp_path}/warehouse", BuildOptions(at("2024-02-01"))
    )
    assert values(build.warehouse.read("fct_trips"), "passenger_count") == [1.0] * len(
        JANUARY_TRIPS
    ) + [2.5]


def test_current_month_option_is_persisted(spark, tmp_path):
    options = BuildOptions(
        at("2024-09-01"), models=["stg_trips"], current_month="latest"
    )
    Warehouse(str(tmp_path), zone_lookup(spark)).update(
        raw(spark, [*JULY_TRIPS, trip("2024-08-01")]), options
    )
    reopened = Warehouse(str(tmp_path), zone_lookup(spark))
    reopened.update(
        raw(spark, []), BuildOptions(at("2024-10-01"), models=["stg_trips"])
    )
    assert values(reopened.read("int_zone_current_demand"), "month") == [
        at("2024-08-01")
    ]


def test_quality_checks_scan_each_trip_model_twice(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path), zone_lookup(spark))
    warehouse.update(
        raw(spark, [*JANUARY_TRIPS, trip(vendorid=9, dolocationid=99)]),
        BuildOptions(at("2024-02-01")),
    )
    for model in ("stg_trips", "int_trips_enriched", "fct_trips"):
        with recorded_plans() as recorder:
            warehouse.check([model])
        assert recorder.text().count("FileScan parquet [trip_id") == 2
        assert recorder.text().count("FileScan parquet") == 2 + recorder.text().count(
            "FileScan parquet [location_id"
        )


def test_cli_detects_and_backfills_missing_month(spark, raw_folder, tmp_path, capsys):
    path_args = ["--raw", str(raw_folder), "--warehouse", f"{tmp_path}/warehouse"]
    assert main(["replay", *path_args, "--through", "2024-01"]) == 0
    assert main(["build", *path_args, "--stamp", "2024-02-01"]) == 0
    assert main(["compact", *path_args[2:]]) == 0
    write_parquet(
        raw_folder / make_trip_filename("2023-12"), [trip("2023-12-05", vendorid=None)]
    )
    assert main(["reconcile", *path_args]) == 1
    assert main(["backfill", *path_args]) == 0
    assert main(["reconcile", *path_args]) == 0
    assert main(["check", *path_args, "--models", "stg_trips"]) == 1
    stdout = capsys.readouterr().out
    assert "3 tier versions recorded" in stdout
    assert "2023-12: 1 of 1 trips are missing" in stdout
    assert "error: not_null(vendor_id)" in stdout


def test_cli_unused_lists_only_unreferenced_folders(spark, tmp_path, capsys):
    warehouse = Warehouse(str(tmp_path), zone_lookup(spark))
    options = BuildOptions(at("2024-08-01"), models=["dim_zones"])
    with in_another_run():
        warehouse.update(raw(spark, []), options)
    warehouse.update(raw(spark, []), options)
    assert main(["unused", str(tmp_path)]) == 0
    [unused_dir] = tmp_path.glob("dim_zones/_write-*")
    assert capsys.readouterr().out.split() == [str(unused_dir)]


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "invalid_row_profile",
                "--data",
                small_tables,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6


def test_quality_suite_declares_expected_checks():
    declared_checks = [
        check for model_checks in warehouse_checks().values() for check in model_checks
    ]
    assert Counter(check.test for check in declared_checks) == {
        "not_null": 16,
        "unique": 7,
        "relationships": 4,
        "accepted_values": 3,
        "expression": 3,
        "unique_combination": 1,
    }
    assert [check.column for check in declared_checks if check.severity == "warn"] == [
        "vendor_id",
        "payment_type",
    ]


def test_each_check_type_counts_failures(spark):
    models = {
        "child": create_dataframe(
            spark,
            [(1, 1), (1, 1), (1, 2), (7, 1), (7, 3), (None, 1), (None, 1)],
            "a int, b int",
        ),
        "parent": create_dataframe(spark, [(7,), (7,), (None,)], "id int"),
    }
    declared_checks = [
        checks.not_null("a"),
        checks.not_null("b"),
        checks.unique("a"),
        checks.unique_combination("a", "b"),
        checks.accepted_values("a", [7], "warn"),
        checks.relationships("a", "parent", "id"),
        checks.expression("a", "> 1"),
    ]
    results = checks.run_checks("child", declared_checks, models.get)
    assert [result.failures for result in results] == [2, 0, 2, 2, 1, 3, 3]
    assert [result.status for result in results] == [
        "error",
        "pass",
        "error",
        "error",
        "warn",
        "error",
        "error",
    ]
