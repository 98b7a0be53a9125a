SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount,
    pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM $named_trips
