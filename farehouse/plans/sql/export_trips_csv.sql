SELECT
    trip_id, pickup_datetime, dropoff_datetime, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    passenger_count, trip_distance, fare_amount, total_amount
FROM $named_trips
