SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount,
    tip_amount, minutes AS trip_duration_minutes, tip_pct
FROM $trips
