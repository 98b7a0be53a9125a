"""Builders for small test inputs. All trips, zones and file names are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from farehouse.models.dimensions import stage_zones
from farehouse.sources import schemas
from farehouse.sources.literals import create_dataframe

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Market", "Core"),
    (3, "South", "Airfield", "Outer"),
]

_ARCHIVE_TYPES = {
    "vendorid": LongType(),
    "passenger_count": DoubleType(),
    "ratecodeid": DoubleType(),
    "payment_type": IntegerType(),
}
ARCHIVE_SCHEMA = schemas.build_schema(
    *(
        StructField(field.name, _ARCHIVE_TYPES.get(field.name, field.dataType))
        for field in reversed(schemas.TRIP_RECORDS_SCHEMA.fields)
        if field.name not in ("congestion_surcharge", "airport_fee")
    ),
    booking_fee=DoubleType(),
)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_trip_filename(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def trip(
    pickup: str | datetime = "2024-01-10 08:00:00",
    seconds: float = 600,
    **changes: object,
) -> dict:
    """Build a valid raw trip record with its pickup month's file name, then apply `changes` as overrides."""
    pickup_time = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "filename": make_trip_filename(f"{pickup_time:%Y-%m}"),
    } | changes


def make_monthly_trips(
    month: str, pickups_per_zone: dict[int | None, int]
) -> list[dict]:
    """Build the given number of distinct, valid trips for each pickup zone."""
    return [
        trip(at(f"{month}-02") + timedelta(hours=i), pulocationid=zone)
        for zone, count in pickups_per_zone.items()
        for i in range(count)
    ]


def raw(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = schemas.TRIP_RECORDS_SCHEMA,
) -> DataFrame:
    return create_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def generate_raw_trips(
    spark: SparkSession, num_rows: int, seconds_apart: int = 10, tasks: int = 1
) -> DataFrame:
    """Generate distinct, valid raw trips starting on 2024-01-01."""
    pickup = expr(f"timestamp_ntz'2024-01-01' + id * INTERVAL {seconds_apart} SECONDS")
    generated_columns = {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup
        + expr("(1 + pmod(hash(id), 3000)) * INTERVAL 1 SECOND"),
        "trip_distance": expr("(1 + pmod(hash(id, 1), 3000)) / 100"),
        "total_amount": expr("pmod(hash(id, 2), 9000) / 100"),
        "filename": format_string(
            make_trip_filename("%s"), pickup.cast("string").substr(1, 7)
        ),
    }
    columns = {name: lit(value) for name, value in trip().items()} | generated_columns
    return spark.range(num_rows, numPartitions=tasks).select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in schemas.TRIP_RECORDS_SCHEMA
        )
    )


def zone_lookup(spark: SparkSession, rows: Sequence[tuple] = ZONES) -> DataFrame:
    return create_dataframe(spark, rows, schemas.ZONE_LOOKUP_SCHEMA)


def zones(spark: SparkSession, rows: Sequence[tuple] = ZONES) -> DataFrame:
    return stage_zones(zone_lookup(spark, rows))


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.TRIP_FILE_SCHEMA
) -> None:
    """Write a single Parquet file, as an upstream publisher would."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), file)


def write_source_tables(
    folder: Path,
    records: Sequence[dict] = (),
    files: Sequence[tuple] = (),
    revisions: Sequence[dict] = (),
    archive: Sequence[dict] = (),
    zone_rows: Sequence[tuple] = (),
    zone_lines: Sequence[str] = (),
) -> str:
    """Write all source tables to `folder` and return its path."""

    def to_records_and_schema(
        rows: Iterable[tuple], schema: StructType
    ) -> tuple[list[dict], StructType]:
        return [dict(zip(schema.names, row, strict=True)) for row in rows], schema

    tables = {
        "trip_records": (records, schemas.TRIP_RECORDS_SCHEMA),
        "trip_revisions": (revisions, schemas.TRIP_REVISIONS_SCHEMA),
        "trip_archive": (archive, ARCHIVE_SCHEMA),
        "trip_files": to_records_and_schema(files, schemas.TRIP_LISTING_SCHEMA),
        "zone_lookup": to_records_and_schema(zone_rows, schemas.ZONE_LOOKUP_SCHEMA),
        "zone_file_lines": to_records_and_schema(
            enumerate(zone_lines), schemas.ZONE_FILE_LINES_SCHEMA
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, schema)
    return str(folder)
