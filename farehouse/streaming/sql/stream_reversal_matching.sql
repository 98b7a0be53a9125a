SELECT
    arg_max(trip_id, total_amount) AS charge_trip_id,
    arg_min(trip_id, total_amount) AS reversal_trip_id,
    pickup_datetime,
    pickup_location_id,
    abs(total_amount) AS amount
FROM $trips
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, amount
HAVING min(total_amount) < 0 AND max(total_amount) > 0
