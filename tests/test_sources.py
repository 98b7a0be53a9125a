from __future__ import annotations

import csv
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from farehouse.plans.compaction import compact
from farehouse.plans.exports import publish_csv, publish_parquet
from farehouse.plans.loading import load_zone_file
from farehouse.plans.queries import load_zone_csv
from farehouse.scratch import (
    eager_checkpoint,
    create_scratch_folder,
    get_checkpoint_dir,
)
from farehouse.session import clone_session
from farehouse.sources import tables
from farehouse.sources.deliveries import write_landing_files
from farehouse.sources.landing import (
    LandingFolder,
    make_start_month_filter,
    make_glob_filter,
)
from farehouse.sources.literals import create_dataframe
from farehouse.sources.outputs import OutputFolder
from farehouse.sources.schemas import TRIP_FILE_SCHEMA, build_schema
from farehouse.sources.stored import StoredTable
from tests.builders import at, make_trip_filename, raw, trip, write_parquet
from tests.comparing import assert_same_rows, sort_rows, values
from tests.failures import in_another_run, stopped_at_rename


def make_dated_df(spark, *rows):
    return create_dataframe(
        spark,
        [(at(day), label) for day, label in rows],
        "day timestamp_ntz, label string",
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), by_month_of="day")
    stored_table.replace(make_dated_df(spark, ("2024-01-05", "a"), ("2024-02-05", "b")))
    return stored_table


def read_labels_from_path(table):
    """Read the labels directly from the table path, asserting that Spark and PyArrow agree."""
    labels = values(table.spark.read.parquet(table.path), "label")
    assert sorted(pq.read_table(table.path)["label"].to_pylist()) == labels
    return labels


def test_append_and_partition_overwrite_leave_other_partitions_unchanged(spark, table):
    january_files = table.data_files("2024-01")
    assert values(
        table.append(
            make_dated_df(spark, ("2024-02-06", "c"), ("2024-03-01", "d")), batch=7
        ),
        "label",
    ) == ["c", "d"]
    assert values(table.read(["2024-02"]), "label") == ["b", "c"]
    assert read_labels_from_path(table) == ["a", "b", "c", "d"]
    table.replace_months(
        make_dated_df(spark, ("2024-02-07", "e")).selectExpr("*", "1 AS extra"),
        ["2024-02", "2024-03"],
    )
    assert values(table.read(), "label") == read_labels_from_path(table) == ["a", "e"]
    assert values(spark.read.parquet(table.path), "extra") == [1, None]
    assert table.data_files("2024-01") == january_files
    assert table.notes()["batch"] == 7
    table.replace(make_dated_df(spark, ("2024-04-01", "f")))
    assert read_labels_from_path(table) == ["f"]
    assert table.months() == ["2024-04"]
    assert OutputFolder(spark, table.path).unused() == []


def test_files_from_previous_run_are_archived_not_deleted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), by_month_of="day")
    with in_another_run():
        table.replace(make_dated_df(spark, ("2024-01-05", "old")))
    table.replace(make_dated_df(spark, ("2024-01-05", "new")))
    assert read_labels_from_path(table) == ["new"]
    [archive_dir] = OutputFolder(spark, table.path).unused()
    assert pq.read_table(f"{archive_dir}/old")["label"].to_pylist() == ["old"]


@pytest.mark.parametrize("stop", range(1, 9))
def test_interrupted_overwrite_is_atomic(spark, table, stop):
    with stopped_at_rename(stop):
        table.replace(make_dated_df(spark, ("2024-02-06", "c"), ("2024-03-01", "d")))
    assert (
        values(table.read(), "label")
        == read_labels_from_path(table)
        == (["a", "b"] if stop == 1 else ["c", "d"])
    )


def test_output_file_count_does_not_grow_with_input_partitions(spark, table):
    table.replace(
        spark.range(960, numPartitions=32).selectExpr(
            "make_timestamp_ntz(2024, id % 3 + 1, 1, 0, 0, 0) AS day"
        )
    )
    assert [len(table.data_files(month)) for month in table.months()] == [1, 1, 1]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, table, tmp_path
):
    for day in ("2024-01-06", "2024-01-07"):
        table.append(make_dated_df(spark, (day, None)))
    unmanaged_file = tmp_path / "part_month=2024-01" / "_note.txt"
    unmanaged_file.write_text("not the library's")
    february_files = table.data_files("2024-02")
    versions = table.month_versions()
    rows = sort_rows(table.read())
    target_bytes = sum(table.data_files("2024-01").values()) - 1
    with stopped_at_rename(1):
        compact(table, target_bytes)
    assert sort_rows(
        compact(table, target_bytes).select("files_before", "files_after")
    ) == [(1, 1), (3, 2)]
    with stopped_at_rename(3):
        compact(table)
    assert sort_rows(table.read()) == rows
    assert len(table.data_files("2024-01")) == 1
    assert (
        table.data_files("2024-02"),
        table.month_versions(),
        unmanaged_file.exists(),
    ) == (february_files, versions, True)


def test_compacts_externally_written_table(spark, tmp_path):
    for day in ("2024-01-05", "2024-01-06"):
        write_parquet(tmp_path / "part_month=2024-01" / f"{day}.parquet", [trip(day)])
    table = StoredTable(spark, str(tmp_path), by_month_of="tpep_pickup_datetime")
    assert sort_rows(compact(table).select("files_before", "files_after")) == [(2, 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert len(list(tmp_path.glob("_write-*/old/*/2024-01-0?.parquet"))) == 2


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr(
                "day", "if(label = 'b', raise_error('lost'), 'z') AS label"
            )
        )
    assert values(table.read(), "label") == ["a", "b"]
    table.append(make_dated_df(spark, ("2024-01-06", "c")))
    assert values(table.read(), "label") == ["a", "b", "c"]


def test_append_rejects_column_type_mismatch(table):
    with pytest.raises(ValueError, match="label"):
        table.append(table.read().selectExpr("day", "1 AS label"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/absent").read()


def test_landing_files_are_listed_recursively_with_relative_paths(spark, tmp_path):
    folder = tmp_path / "landing é"
    for name in (
        make_trip_filename("2024-01"),
        f"late/deep/{make_trip_filename('2024-02')}",
        make_trip_filename("latest"),
        "other.parquet",
    ):
        write_parquet(folder / name, [trip()])
    (folder / "notes.txt").write_text("not Parquet")
    landing = LandingFolder(spark, str(folder))
    assert values(landing.read(make_start_month_filter("2024-02")), "filename") == [
        f"late/deep/{make_trip_filename('2024-02')}"
    ]
    assert landing.read(make_glob_filter()).count() == 3
    assert landing.read(make_start_month_filter("2030-01")).count() == 0


def test_file_schemas_are_aligned_by_column_name(spark, tmp_path):
    legacy_schema = build_schema(old=StringType(), VendorID=LongType())
    write_parquet(
        tmp_path / make_trip_filename("2023-01"),
        [{"VendorID": 1, "old": "x"}],
        legacy_schema,
    )
    write_parquet(
        tmp_path / make_trip_filename("2024-01"),
        [{"vendorid": 2}],
        build_schema(vendorid=IntegerType()),
    )
    df = LandingFolder(spark, str(tmp_path)).read(
        make_glob_filter(), build_schema(*TRIP_FILE_SCHEMA, old=StringType())
    )
    assert sort_rows(df.select("vendorid", "old", "fare_amount")) == [
        (1, "x", None),
        (2, None, None),
    ]


def test_unusual_filenames_round_trip_through_landing_folder(spark):
    filenames = [
        "/a//b/",
        "../up",
        "_x/.y",
        "a b+%20é",
        "c:d",
        "[x]{y}*?\\",
        "k=v/w",
        "nest",
        "nest/part-1",
    ]
    landing = write_landing_files(
        raw(spark, [trip(filename=name) for name in filenames]),
        raw(spark, [trip(filename="nest")]),
    )
    assert values(landing.read(lambda _: True), "filename") == sorted(
        [*filenames, "nest"]
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "N/A",
        "null",
        ' a, "b" ',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "é東",
        "#x",
        '""',
    ]
    texts += ["lone\rreturn", 'nul\0"']
    schema = StructType.fromDDL("text string, moment timestamp_ntz, amount double")
    df = create_dataframe(
        spark,
        [(text, at("2024-03-10 02:30:00.000001"), 0.1 + 0.2) for text in texts],
        schema,
    )
    assert sort_rows(publish_csv(df, str(tmp_path))) == sort_rows(df)

    parsed_texts = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            parsed_texts += [record["text"] for record in csv.DictReader(file)]
    assert sorted(parsed_texts) == sorted(text or "" for text in texts)


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    with in_another_run():
        publish_parquet(
            make_dated_df(spark, ("2024-01-05", "a"), ("2024-02-05", "b")),
            str(tmp_path),
            "label",
        )
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('lost')) AS day", "'c' AS label"
    )
    with pytest.raises(PySparkException):
        publish_parquet(failing_df, str(tmp_path), "label")
    assert values(spark.read.parquet(str(tmp_path)), "label") == ["a", "b"]
    assert values(
        publish_parquet(
            make_dated_df(spark, ("2024-01-05", "a")), str(tmp_path), "label"
        ),
        "label",
    ) == ["a"]
    assert values(spark.read.parquet(str(tmp_path)), "label") == ["a"]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 1
    assert [folder.name for folder in tmp_path.glob("label=*")] == ["label=a"]


def test_export_preserves_unmanaged_files(spark, tmp_path):
    (tmp_path / "part-mine.csv").write_text("day,label\n,mine\n")
    for label in "ab":
        assert values(
            publish_csv(make_dated_df(spark, ("2024-01-05", label)), str(tmp_path)),
            "label",
        ) == [label]
    assert values(spark.read.csv(str(tmp_path), header=True), "label") == ["b", "mine"]


def test_malformed_zone_lines_are_quarantined(spark, tmp_path):
    # Synthetic CSV lines, some intentionally malformed.
    accepted = {
        '1,"North, Upper","The ""Quay""",N/A': (1, "North, Upper", 'The "Quay"', "N/A"),
        '+2, a ,b"c\\,""': (2, " a ", 'b"c\\', None),
        '8,a\rb,"\0",c': (8, "a\rb", "\0", "c"),
        ",,,": (None, None, None, None),
        '"-3","é\\",#x, ': (-3, "é\\", "#x", " "),
    }
    rejected = {
        '4,a,"b,c': "open_quote",
        "5,a,b": "field_count",
        "6,a,b,c,": "field_count",
        " 7,a,b,c": "location_id",
        "9223372036854775808,a,b,c": "location_id",
    }
    header = "LocationID,Borough,Zone,service_zone"
    (tmp_path / "zones.csv").write_text(
        "\r\n".join([header, *accepted, "", header, *rejected, *accepted]), "utf-8"
    )
    dimension_table = StoredTable(spark, f"{tmp_path}/zones")
    quarantine_table = StoredTable(spark, f"{tmp_path}/rejected")
    assert_same_rows(
        load_zone_file(f"{tmp_path}/zones.csv", dimension_table, quarantine_table),
        2 * list(accepted.values()),
    )
    assert_same_rows(quarantine_table.read(), rejected.items())


def test_load_zone_csv_matches_python_csv_reader(spark, small_tables):
    expected = []
    for line in values(tables.zone_file_lines(spark, small_tables), "line_text"):
        fields = [field or None for field in next(csv.reader([line]))]
        if len(fields) == 4 and (fields[0] or "0").isdigit():
            expected.append((fields[0] and int(fields[0]), *fields[1:]))
    assert_same_rows(load_zone_csv(spark, small_tables), expected)


def test_scratch_space_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert create_scratch_folder(spark).startswith(checkpoint_dir)
    eager_checkpoint(spark.range(1))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    cloned_session = clone_session(
        clone_session(spark, {partitions_key: "3"}), {max_records_key: "5"}
    )
    assert (
        cloned_session.conf.get(partitions_key),
        cloned_session.conf.get(max_records_key),
    ) == ("3", "5")
    assert (spark.conf.get(partitions_key), spark.conf.get(max_records_key)) == (
        "8",
        "0",
    )
