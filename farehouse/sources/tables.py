"""Readers for the source tables in a data folder, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources import schemas


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reported trips, each with the path of its source file."""
    return spark.read.schema(schemas.TRIP_RECORDS_SCHEMA).parquet(
        f"{data_dir}/trip_records.parquet"
    )


def trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read republished trips, with the time each revision was issued."""
    return spark.read.schema(schemas.TRIP_REVISIONS_SCHEMA).parquet(
        f"{data_dir}/trip_revisions.parquet"
    )


def trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical trips using the schema they were stored with."""
    return spark.read.parquet(f"{data_dir}/trip_archive.parquet")


def trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing of delivered files. Files with the same `arrived_at` form one delivery batch."""
    return spark.read.schema(schemas.TRIP_LISTING_SCHEMA).parquet(
        f"{data_dir}/trip_files.parquet"
    )


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official zone lookup table, which has one row per location ID."""
    return spark.read.schema(schemas.ZONE_LOOKUP_SCHEMA).parquet(
        f"{data_dir}/zone_lookup.parquet"
    )


def zone_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines of a hand-edited zone file."""
    return spark.read.schema(schemas.ZONE_FILE_LINES_SCHEMA).parquet(
        f"{data_dir}/zone_file_lines.parquet"
    )
