SELECT
    unnest(staged), pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    minutes AS trip_duration_minutes, month AS pickup_month, tip_pct
FROM $named_trips
