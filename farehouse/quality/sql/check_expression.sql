SELECT column_name, filename, trip_id, pickup_datetime, fare_amount, trip_distance
FROM $raw_rows, LATERAL (
    VALUES
        ('fare_amount', fare_amount < 0),
        ('trip_distance', trip_distance <= 0),
        ('pickup_datetime', pickup_datetime > TIMESTAMP '2025-01-01')
) AS bounds (column_name, is_broken)
WHERE is_broken
