"""Trip exports for external tools. Each export overwrites the previous one and preserves unrelated files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.amounts import sum_amount
from farehouse.functions.clock import year_month
from farehouse.functions.file_names import file_month_text
from farehouse.models import staging
from farehouse.models.dimensions import with_route_names
from farehouse.operators.sampling import sample_smallest_ids_per_period
from farehouse.sources.csv_files import read_csv, write_csv
from farehouse.sources.outputs import FILE_PREFIX, OutputFolder, is_library_file

CSV_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
)
SAMPLE_TRIPS_PER_MONTH = 300
EXPORT_FILE_PATTERN = f"{FILE_PREFIX}*"


def publish_parquet(df: DataFrame, folder: str, partition_column: str) -> DataFrame:
    """Write Parquet partitioned by `partition_column`, and return the data read back from the output."""
    output = OutputFolder(df.sparkSession, folder)
    with output.replacing(output.entries(is_library_file)) as stage:
        stage.writer(df.hint("rebalance", partition_column)).partitionBy(
            partition_column
        ).parquet(stage.folder)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder, pathGlobFilter=EXPORT_FILE_PATTERN)
        .select(*df.columns)
    )


def publish_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write CSV files with headers, and return the data read back from the output."""
    output = OutputFolder(df.sparkSession, folder)
    with output.replacing(output.entries(is_library_file)) as stage:
        write_csv(stage.writer(df), stage.folder)
    return read_csv(df.sparkSession, folder, df.schema, EXPORT_FILE_PATTERN)


def export_months(trips: DataFrame, folder: str) -> DataFrame:
    """Export staged trips partitioned by pickup month, and return a manifest of the written partitions."""
    output_df = publish_parquet(
        trips.withColumn("export_month", year_month("pickup_datetime")),
        folder,
        "export_month",
    )
    return output_df.groupBy("export_month").agg(
        expr("count(*) AS trips"),
        expr("min(pickup_datetime) AS first_pickup"),
        expr("max(pickup_datetime) AS last_pickup"),
        expr("min(trip_id) AS least_trip_id"),
        expr("max(trip_id) AS greatest_trip_id"),
        sum_amount("total_amount").alias("revenue"),
    )


def export_trips_with_zone_names(
    trips: DataFrame, zones: DataFrame, folder: str
) -> DataFrame:
    """Export trips with their zone names as CSV, and return the data read back from the output."""
    return publish_csv(with_route_names(trips, zones).selectExpr(*CSV_COLUMNS), folder)


def export_sample(
    raw_df: DataFrame, folder: str, trips_per_month: int = SAMPLE_TRIPS_PER_MONTH
) -> DataFrame:
    """Export a deterministic test sample of the smallest trip IDs in each file month.

    All raw rows for those IDs are exported, including invalid rows and duplicates.
    """
    keyed_df = staging.rename_to_staging(raw_df).select(
        file_month_text("filename").alias("file_month"),
        staging.trip_id().alias("trip_id"),
        "*",
    )
    sample_df = sample_smallest_ids_per_period(
        keyed_df, "file_month", "trip_id", trips_per_month
    )
    return publish_parquet(
        staging.rename_to_raw(sample_df.filter("file_month != ''")),
        folder,
        "file_month",
    )
