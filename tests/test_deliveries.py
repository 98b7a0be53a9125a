from __future__ import annotations

from farehouse.sources.deliveries import write_landing_files
from farehouse.sources.landing import make_glob_filter
from tests.builders import generate_raw_trips
from tests.comparing import assert_same_rows
from tests.costs import measured


def test_landing_files_are_written_without_sort_buffering(spark, tmp_path):
    raw_df = generate_raw_trips(spark, 2000, seconds_apart=10_000)
    with measured(spark, tmp_path / "log") as metrics:
        landing = write_landing_files(raw_df)
    assert metrics.writer_memory == 0
    assert_same_rows(landing.read(make_glob_filter()), raw_df)


def test_task_can_write_more_files_than_open_file_limit(spark):
    monthly_df = generate_raw_trips(spark, 40, seconds_apart=31 * 24 * 3600)
    raw_df = monthly_df.union(monthly_df).coalesce(1)
    assert_same_rows(write_landing_files(raw_df).read(make_glob_filter()), raw_df)


def test_landing_files_are_smaller_than_default_parquet_output(spark, tmp_path):
    raw_df = generate_raw_trips(spark, 20_000)
    raw_df.drop("filename").write.parquet(str(tmp_path / "plain"))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    landing_bytes, baseline_bytes = (
        reader.load(path).selectExpr("sum(length)").first()[0]
        for path in (write_landing_files(raw_df).path, str(tmp_path))
    )
    assert landing_bytes < 0.85 * baseline_bytes
