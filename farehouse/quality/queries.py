"""Data quality checks and audits over the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import inputs, staging
from farehouse.quality import (
    duplicates,
    findings,
    load_audits,
    monitors,
    near_duplicates,
    raw_audits,
)
from farehouse.sources import tables
from farehouse.sources.stored import create_scratch_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a null in a required column."""
    return findings.find_missing_required_values(
        inputs.load_valid_trips(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognized vendor and payment codes in staged trips, with their first and last pickup times."""
    return findings.find_invalid_codes(inputs.load_valid_trips(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips whose pickup or dropoff zone is missing from the zone dimension."""
    return findings.find_unknown_zones(
        inputs.load_valid_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose fare, distance or pickup time is out of bounds."""
    return findings.find_out_of_bounds_values(
        inputs.load_renamed_trips(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip ids among valid raw rows, distinguishing harmless duplicates from conflicting records."""
    return duplicates.find_duplicate_trips(inputs.load_valid_trips(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips whose keys differ only in the total amount."""
    return duplicates.find_conflicting_totals(inputs.load_valid_trips(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw records that are identical in every field."""
    return staging.rename_to_raw(
        duplicates.find_exact_duplicates(inputs.load_renamed_trips(spark, data_dir))
    )


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of raw billing records consisting of a charge and its exact reversal."""
    return duplicates.find_reversed_charges(inputs.load_renamed_trips(spark, data_dir))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group staged trips that differ only by timestamp shifts of up to a minute."""
    return near_duplicates.find_near_duplicate_groups(
        inputs.load_valid_trips(spark, data_dir)
    )


def file_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's overlap with other files, to show whether skipping a misnamed file loses trips."""
    return duplicates.summarize_file_overlap(inputs.load_renamed_trips(spark, data_dir))


def invalid_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw rows rejected by each validity rule, and the overall rejection rate."""
    return raw_audits.count_rejections_per_rule(tables.trip_records(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid raw rows to separate tables, and return the invalid rows with all rejection reasons."""
    return raw_audits.quarantine(
        tables.trip_records(spark, data_dir),
        create_scratch_table(spark),
        create_scratch_table(spark),
    )


def out_of_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's out-of-month rows and measure how far they would advance an unguarded load's watermark."""
    return raw_audits.summarize_out_of_month_rows(tables.trip_records(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric raw column by file month to detect changes in the source data."""
    return raw_audits.profile_columns(tables.trip_records(spark, data_dir))


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, by month and vendor."""
    return raw_audits.reconcile_totals(inputs.load_valid_trips(spark, data_dir))


def refund_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue from staged trips whose refunds are dropped by validation."""
    return raw_audits.summarize_dropped_refunds(tables.trip_records(spark, data_dir))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source trips missed by an incremental load, by month."""
    return load_audits.audit_incremental_completeness(
        inputs.load_valid_trips(spark, data_dir), tables.trip_files(spark, data_dir)
    )


def late_trips_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving trips by the days of watermark lookback needed to recover them."""
    return load_audits.count_missed_trips_by_lookback(
        inputs.load_valid_trips(spark, data_dir), tables.trip_files(spark, data_dir)
    )


def watermark_guard_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the valid trips lost to bad timestamps with no guard, a date bound, and the file-month rule."""
    return load_audits.compare_guards(
        tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir)
    )


def vendor_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per vendor, flagging unusually low or high volume."""
    return monitors.detect_vendor_volume_anomalies(inputs.trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare, distance and duration distributions."""
    return monitors.compute_distribution_drift(
        inputs.trips(spark, data_dir, "trip_distance")
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose fare is an outlier for their route."""
    return monitors.find_fare_outliers(inputs.load_valid_trips(spark, data_dir))
