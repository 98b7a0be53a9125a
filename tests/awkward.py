"""Source tables in which the rare cases are common. All rows are made up, and corrupted on purpose."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import at, trip, write_source_tables

# (file name, month of most rows, row count, arrival time or None if the file is missing from the listing)
FILES = [
    ("a b/100%25+é/yellow_tripdata_2022-12.parquet", "2022-12", 30, "2024-01-05"),
    (
        "_hidden/.x/yellow_tripdata_2024-01.parquet",
        "2024-01",
        90,
        "2024-02-06 07:00:00.000001",
    ),
    (
        "day=1/[1]{2}*?/yellow_tripdata_2024-03.parquet",
        "2024-03",
        130,
        "2024-03-10 02:30:00",
    ),
    ("late/yellow_tripdata_2024-02.parquet", "2024-02", 110, "2024-05-07"),
    ("again/yellow_tripdata_2024-03.parquet", "2024-03", 40, "2024-05-07"),
    ("s3://bucket/../yellow_tripdata_2024-06.parquet.bak", "2024-06", 30, "2024-07-08"),
    ("Yellow_tripdata_2024-06.parquet", "2024-06", 10, "2024-07-08"),
    ("yellow_tripdata_2024-13.parquet", "2024-06", 10, "2024-07-09"),
    ("empty/yellow_tripdata_2024-07.parquet", "2024-07", 0, "2024-08-06"),
    ("unlisted/part-1/yellow_tripdata_2024-08.parquet", "2024-08", 100, None),
    (
        "yellow_tripdata_2024-10.parquet.d/yellow_tripdata_2024-09.parquet",
        "2024-10",
        220,
        "2024-11-03 01:30:00",
    ),
    ("/yellow_tripdata_latest.parquet", "2024-11", 10, "2024-11-03 01:30:00"),
    ("it's/yellow_tripdata_2024-11.parquet", "2024-11", 280, "2024-12-05"),
    ("yellow_tripdata_2024-12.parquet", "2024-12", 160, "2025-01-07"),
    ("yellow_tripdata_2025-01.parquet", "2025-01", 10, "2025-02-05"),
]
ZONES = [
    (1, "North", 'Quay, "Old"', "Core"),
    (2, "north", " padded ", None),
    (3, None, "back\\slash", "N/A"),
    (4, "Süd", None, ""),
    (5, "Süd", "", "Outer"),
    (6, "", "two\nlines", "Outer"),
    (-7, "N/A", "N/A", "Outer"),
    (50, "Unused", "Unused", "Outer"),
]
ZONE_IDS = [1, 1, 1, 2, 2, 3, 4, 5, 6, -7, 2**40, None]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.25, 54321.99]
NUMERIC_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "airport_fee",
)
EDGE_CASE_TRIPS = [
    trip("2024-03-10 02:30:00", filename=FILES[2][0]),
    trip("2024-03-10 01:59:59", 3601, filename=FILES[2][0]),
    trip("2024-11-03 00:59:00", 7200, filename=FILES[12][0]),
    trip("2024-03-31 00:00:00", 5 * 86400, filename=FILES[4][0]),
    trip("2025-01-01 00:00:00"),
    trip("2025-01-01 00:00:00.000001"),
    trip("2026-06-26 00:00:00", filename=FILES[5][0]),
    trip("1969-12-31 23:59:59.5", filename=FILES[1][0]),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    records = [*EDGE_CASE_TRIPS]
    for name, month, count, _ in FILES:
        for _ in range(count):
            month_records = [
                row
                for row in records
                if str(row["tpep_pickup_datetime"]).startswith(month)
            ]
            is_duplicate = month_records and rng.random() < 0.25
            row = (
                _make_trip_variant(rng.choice(month_records), rng)
                if is_duplicate
                else _make_random_trip(month, rng)
            )
            records.append(row | {"filename": name})
    issue_times = [at("2025-03-09 02:30:00"), at("2025-02-01"), at("2025-04-01")]
    trips_to_revise = rng.sample(records, 60)
    revisions = [
        _make_trip_variant(rng.choice(trips_to_revise), rng)
        | {"issued_at": rng.choice(issue_times)}
        for _ in range(200)
    ]
    archive = [
        _make_random_trip("2023-12", rng)
        | {
            "passenger_count": rng.choice([1.0, 1.5, math.nan]),
            "booking_fee": rng.choice([None, 1.25]),
        }
        for _ in range(50)
    ]
    listing = [(name, at(arrival)) for name, _, _, arrival in FILES if arrival]
    return write_source_tables(
        folder,
        records,
        listing,
        revisions,
        archive,
        ZONES,
        ["LocationID,Borough,Zone,service_zone"],
    )


def _make_random_trip(month: str, rng: random.Random) -> dict:
    offset = timedelta(
        days=rng.choice([0, 1, 1, 8, 15, 22, 27, 29, 31]),
        minutes=rng.choice([0, 15, 30, 46, 8 * 60, 1439]),
        microseconds=rng.choice([0, 0, 1, 250_000, 59_999_999]),
    )
    fare = rng.choice([4.0, 10.01, 10.02, 10.5, 11.0, 12.35, 80.0])
    row = trip(
        at(f"{month}-01") + offset,
        rng.choice([0, 0.5, 59, 61, 900, 900, 1234, 86400, 200_000]),
        vendorid=rng.choice([1, 1, 2, 2, 9, None]),
        pulocationid=rng.choice(ZONE_IDS),
        dolocationid=rng.choice(ZONE_IDS),
        passenger_count=rng.choice([1, 2, None]),
        payment_type=rng.choice([1, 1, 2, 9, -1, None]),
        trip_distance=rng.choice([0.4, 2.0, 4.99, 5.0, 10.0, 31.5]),
        store_and_fwd_flag=rng.choice(["N", "n", "", " N", None]),
        fare_amount=fare,
        total_amount=round(fare + rng.choice([3.5, 3.5, 1.0, 6.0]), 2),
    )
    if rng.random() < 0.3:
        row[rng.choice(NUMERIC_COLUMNS)] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < 0.03:
        row[rng.choice(["tpep_pickup_datetime", "tpep_dropoff_datetime"])] = None
    return row


def _make_trip_variant(row: dict, rng: random.Random) -> dict:
    """Return a duplicate, reversal, refund or correction of `row`, chosen at random."""
    negated = {
        name: row[name] and -row[name] for name in ("total_amount", "fare_amount")
    }
    changes = [
        {},
        {"total_amount": negated["total_amount"]},
        negated,
        {"passenger_count": rng.choice([0, 3, None])},
        {"payment_type": rng.choice([0, 8, None])},
        {rng.choice(NUMERIC_COLUMNS): rng.choice(EDGE_CASE_NUMBERS)},
    ]
    return row | rng.choice(changes)
