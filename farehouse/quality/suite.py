"""Data quality checks for the warehouse models."""

from __future__ import annotations

from datetime import datetime

from farehouse.models.demand import TIERS
from farehouse.models.staging import LATEST_VALID_PICKUP, ROUTE_COLUMNS
from farehouse.quality.checks import (
    Check,
    accepted_values,
    expression,
    not_null,
    relationships,
    unique,
    unique_combination,
)

# Known vendor and payment codes. The publisher adds new ones without notice, so unknown codes only trigger a warning.
ACCEPTED_CODES = {
    "vendor_id": (1, 2, 6, 7),
    "payment_type": (0, 1, 2, 3, 4, 5, 6),
}
REQUIRED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
)


def value_bounds(latest_valid_pickup: datetime = LATEST_VALID_PICKUP) -> dict[str, str]:
    """Return the SQL range constraints for pickup time, fare and distance, keyed by column."""
    return {
        "pickup_datetime": f"<= timestamp_ntz'{latest_valid_pickup}'",
        "fare_amount": ">= 0",
        "trip_distance": "> 0",
    }


def warehouse_checks(
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> dict[str, list[Check]]:
    """Return the checks keyed by model name, omitting models without checks."""
    return {
        "stg_trips": [
            unique("trip_id"),
            *(not_null(column) for column in REQUIRED_COLUMNS),
            *(
                accepted_values(column, codes, "warn")
                for column, codes in ACCEPTED_CODES.items()
            ),
            *(
                expression(column, bound)
                for column, bound in value_bounds(latest_valid_pickup).items()
            ),
            *_zone_foreign_key_checks("stg_zones"),
        ],
        "stg_zones": [*_primary_key_checks("location_id"), not_null("borough")],
        "int_trips_enriched": _primary_key_checks("trip_id"),
        "int_zone_monthly_demand": [
            not_null("location_id"),
            not_null("month"),
            unique_combination("location_id", "month"),
            accepted_values("demand_tier", TIERS),
        ],
        "int_zone_current_demand": _primary_key_checks("location_id"),
        "fct_trips": [
            *_primary_key_checks("trip_id"),
            *_zone_foreign_key_checks("dim_zones"),
        ],
        "dim_zones": _primary_key_checks("location_id"),
        "dim_dates": _primary_key_checks("date_day"),
        "mart_zone_demand_summary": [not_null("zone")],
    }


def _primary_key_checks(column: str) -> list[Check]:
    return [unique(column), not_null(column)]


def _zone_foreign_key_checks(model: str) -> list[Check]:
    return [relationships(column, model, "location_id") for column in ROUTE_COLUMNS]
