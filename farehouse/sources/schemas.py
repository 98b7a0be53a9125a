"""Schemas for the raw data. Spark matches file columns to them by name, ignoring case."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by `columns` as nullable fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


TRIP_FILE_SCHEMA = build_schema(
    vendorid=IntegerType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)
# Union of the columns from all versions of the trip file schema.
MERGED_TRIP_FILE_SCHEMA = build_schema(*TRIP_FILE_SCHEMA, booking_fee=DoubleType())
REVISION_FILE_SCHEMA = build_schema(*TRIP_FILE_SCHEMA, issued_at=TimestampNTZType())

TRIP_RECORDS_SCHEMA = build_schema(*TRIP_FILE_SCHEMA, filename=StringType())
TRIP_REVISIONS_SCHEMA = build_schema(*TRIP_RECORDS_SCHEMA, issued_at=TimestampNTZType())
TRIP_LISTING_SCHEMA = build_schema(filename=StringType(), arrived_at=TimestampNTZType())

ZONE_LOOKUP_SCHEMA = build_schema(
    locationid=LongType(),
    borough=StringType(),
    zone=StringType(),
    service_zone=StringType(),
)
ZONE_FILE_LINES_SCHEMA = build_schema(line_no=LongType(), line_text=StringType())
