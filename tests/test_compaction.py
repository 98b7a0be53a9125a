from __future__ import annotations

from farehouse.plans.compaction import compact, compact_trips
from farehouse.sources.literals import create_dataframe
from farehouse.sources.stored import create_scratch_table
from tests.builders import at
from tests.comparing import sort_rows, values
from tests.costs import measured


def test_small_files_are_merged_without_shuffle(spark, tmp_path):
    table = create_scratch_table(spark, by_month_of="day")
    table.replace(
        spark.range(900, numPartitions=9).selectExpr("id", "date'2024-01-05' AS day"),
        clustered=True,
    )
    target_bytes = sum(table.data_files("2024-01").values()) // 3 + 1
    with measured(spark, tmp_path / "log") as metrics:
        report = compact(table, target_bytes)
    assert metrics.shuffled_rows == 0
    assert sort_rows(report.select("files_before", "files_after")) == [(9, 3)]
    assert values(table.read(), "id") == list(range(900))


def test_oversized_file_is_split(spark):
    table = create_scratch_table(spark, by_month_of="day")
    ids_df = spark.range(5000, numPartitions=1).union(
        spark.range(5000, 5008, numPartitions=8)
    )
    table.replace(
        ids_df.selectExpr("md5(string(id)) AS id", "date'2024-01-05' AS day"),
        clustered=True,
    )
    target_bytes = sum(table.data_files("2024-01").values()) // 4 + 1
    report = compact(table, target_bytes).first()
    assert report.files_after == 4 and report.largest_file_bytes <= 2 * target_bytes
    assert table.read().distinct().count() == 5008


def test_report_counts_distinct_trip_ids_per_month(spark):
    rows = [
        (trip_id, at("2024-01-05"), 1.0) for trip_id in ("a", "a", "a", "b", None, None)
    ]
    rows += [("a", at("2024-02-05"), None)]
    table = create_scratch_table(spark, by_month_of="pickup_datetime")
    table.replace(
        create_dataframe(
            spark,
            rows,
            "trip_id string, pickup_datetime timestamp_ntz, total_amount double",
        )
    )
    assert sort_rows(
        compact_trips(table).select("trips", "distinct_trips", "revenue")
    ) == [(1, 1, 0.0), (6, 2, 6.0)]
