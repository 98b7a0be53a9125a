"""Individual model steps, each run in isolation against the source tables in a data directory.

Use these to debug an unexpected value in a mart by inspecting the output of a single scan, rule, join or expression.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.functions import clock
from farehouse.functions.amounts import round_scaled
from farehouse.functions.file_names import file_month, file_month_text
from farehouse.models import demand, dimensions, inputs, staging, trips
from farehouse.models.staging import TRIP_KEY
from farehouse.operators import calendars
from farehouse.operators.columns import null_non_finite
from farehouse.sources import schemas, tables
from farehouse.sources.deliveries import write_landing_files
from farehouse.sources.landing import make_glob_filter
from farehouse.sources.stored import create_scratch_table


def scan_parquet_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files matching the trip file glob into one DataFrame."""
    return null_non_finite(
        write_landing_files(tables.trip_records(spark, data_dir)).read(
            make_glob_filter()
        )
    ).drop("filename")


def scan_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived and current files together and select the columns that differ between their schemas."""
    landing = write_landing_files(
        tables.trip_archive(spark, data_dir), tables.trip_records(spark, data_dir)
    )
    df = null_non_finite(
        landing.read(make_glob_filter(), schemas.MERGED_TRIP_FILE_SCHEMA)
    )
    return df.select(
        "vendorid",
        "passenger_count",
        "payment_type",
        "congestion_surcharge",
        "booking_fee",
        "filename",
    )


def scan_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and pickup time range of each scanned trip file."""
    df = write_landing_files(tables.trip_records(spark, data_dir)).read(
        make_glob_filter()
    )
    return df.groupBy("filename").agg(
        expr("count(*) AS raw_rows"),
        expr("min(tpep_pickup_datetime) AS first_pickup"),
        expr("max(tpep_pickup_datetime) AS last_pickup"),
    )


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register enriched trips as a temp view and count trips per pickup borough in SQL."""
    enriched_df = trips.enrich_trips(
        inputs.load_staged_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
    enriched_df.createOrReplaceTempView("enriched_trips")
    return spark.sql(
        "SELECT pickup_borough, count(*) AS trips FROM enriched_trips GROUP BY pickup_borough"
    )


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly demand as a table instead of a view, and read it back."""
    return create_scratch_table(spark, by_month_of="month").replace(
        _monthly_demand(spark, data_dir)
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the columns that staging keeps, without filtering any raw rows."""
    return inputs.load_renamed_trips(spark, data_dir).select(
        *staging.STAGED_COLUMNS[1:]
    )


def project_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged trip's key and tip amount, with the measures derived from them."""
    return trips.build_trip_facts(
        inputs.trips(spark, data_dir, "tip_amount").select(*TRIP_KEY, "tip_amount")
    )


def project_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the key columns of staged trips, which is all that most reports read."""
    return inputs.trips(spark, data_dir)


def filter_valid_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-negative fare."""
    return _filter_by_rule("fare", spark, data_dir)


def filter_valid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a positive distance."""
    return _filter_by_rule("distance", spark, data_dir)


def filter_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose dropoff time is after their pickup time."""
    return _filter_by_rule("time_order", spark, data_dir)


def filter_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose pickup time is within the dataset's valid date range."""
    return _filter_by_rule("date_bounds", spark, data_dir)


def filter_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose pickup month matches the month in their file name."""
    return _filter_by_rule("file_month", spark, data_dir)


def filter_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of staged trips after the archive's latest valid pickup, or no rows if it has none."""
    archive_watermark = staging.valid_rows(tables.trip_archive(spark, data_dir)).agg(
        F.max("pickup_datetime")
    )
    return inputs.trips(spark, data_dir).filter(
        col("pickup_datetime") > archive_watermark.scalar()
    )


def join_zone_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged trip keys to their pickup and dropoff zone names."""
    return dimensions.with_route_names(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def join_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly demand to zone and borough names, keeping the location ID."""
    return dimensions.with_zone_names(
        _monthly_demand(spark, data_dir), inputs.zones(spark, data_dir)
    )


def join_selected_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current demand using the latest month instead of the busiest."""
    return demand.get_current_demand(
        inputs.load_monthly_demand(spark, data_dir), by="latest"
    )


def agg_zone_month_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips by pickup zone and month."""
    return _monthly_demand(spark, data_dir).select("location_id", "month", "trip_count")


def agg_zone_month_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average fare and duration by pickup zone and month."""
    return _monthly_demand(spark, data_dir).select(
        "location_id", "month", "avg_fare", "avg_trip_duration_minutes"
    )


def agg_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips by month."""
    return demand.aggregate_by_month(_monthly_demand(spark, data_dir))


def agg_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid pickup time, which is the high watermark for the next incremental load."""
    return inputs.load_valid_trips(spark, data_dir).agg(
        expr("max(pickup_datetime) AS latest_pickup")
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by trip key without validating them first."""
    return staging.deduplicate_trips(inputs.load_renamed_trips(spark, data_dir))


def ntile_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's demand tercile per month, where 1 is the lowest demand."""
    return _monthly_demand(spark, data_dir).selectExpr(
        "location_id", "month", f"{demand.DEMAND_TERCILE} AS third"
    )


def tier_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of zones and their minimum and maximum trip counts per month and tier."""
    return (
        _monthly_demand(spark, data_dir)
        .groupBy("month", "demand_tier")
        .agg(
            expr("count(*) AS zones"),
            expr("min(trip_count) AS least"),
            expr("max(trip_count) AS most"),
        )
    )


def top_month_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest month, which is treated as current, with its trip count."""
    return demand.current_month(agg_month_totals(spark, data_dir))


def sort_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort monthly demand in the order used by the summary report."""
    return demand.sort_for_report(inputs.load_monthly_demand(spark, data_dir))


def format_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by pickup month, formatted as it appears in file names."""
    return _count_rows_by(
        inputs.load_renamed_trips(spark, data_dir),
        pickup_month=clock.year_month("pickup_datetime"),
    )


def extract_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by the month in their file name, using an empty string if there is none."""
    return _count_rows_by(
        inputs.load_renamed_trips(spark, data_dir),
        file_month=file_month_text("filename"),
    )


def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by the month in their file name, cast to both a date and a timestamp."""
    first_day = file_month("filename").try_cast("date")
    return _count_rows_by(
        inputs.load_renamed_trips(spark, data_dir),
        first_day=first_day,
        first_instant=first_day.cast("timestamp_ntz"),
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by trip duration, measured in minute boundaries crossed."""
    return _count_rows_by(
        inputs.load_valid_trips(spark, data_dir), minutes=trips.trip_minutes()
    )


def truncate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by pickup month."""
    return _count_rows_by(
        inputs.load_valid_trips(spark, data_dir), month=trips.pickup_month()
    )


def tip_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by tip percentage."""
    return _count_rows_by(
        inputs.load_valid_trips(spark, data_dir), tip_pct=trips.tip_pct()
    )


def round_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by distance rounded to 0.1 miles, using the same rounding as tip percentages."""
    return _count_rows_by(
        inputs.load_valid_trips(spark, data_dir), miles=round_scaled("trip_distance", 1)
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by pickup year, month and day."""
    return _count_rows_by(
        inputs.load_valid_trips(spark, data_dir), **clock.date_parts("pickup_datetime")
    )


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by pickup day of week."""
    return _count_rows_by(
        inputs.load_valid_trips(spark, data_dir),
        day_name=clock.day_name("pickup_datetime"),
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by whether the pickup falls on a weekend."""
    return _count_rows_by(
        inputs.load_renamed_trips(spark, data_dir),
        is_weekend=clock.is_weekend("pickup_datetime"),
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date from the first valid pickup through the last, the range the date dimension must cover."""
    pickup_dates = inputs.load_valid_trips(spark, data_dir).selectExpr(
        "date(pickup_datetime) AS day"
    )
    min_date, max_date = pickup_dates.agg(F.min("day"), F.max("day")).first()
    if min_date is None:
        return calendars.date_spine(spark, date.max, date.max)
    return calendars.date_spine(spark, min_date, max_date + timedelta(days=1))


def _monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_demand(inputs.trips(spark, data_dir))


def _filter_by_rule(rule_name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return null_non_finite(
        tables.trip_records(spark, data_dir).filter(staging.validity_rules()[rule_name])
    )


def _count_rows_by(df: DataFrame, **group_cols: Column) -> DataFrame:
    return df.groupBy(*(column.alias(name) for name, column in group_cols.items())).agg(
        expr("count(*) AS n_rows")
    )
