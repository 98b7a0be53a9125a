SELECT column_name, trip_id, pickup_datetime
FROM $trips, LATERAL (
    VALUES
        ('trip_id', trip_id IS NULL),
        ('vendor_id', vendor_id IS NULL),
        ('pickup_datetime', pickup_datetime IS NULL),
        ('dropoff_datetime', dropoff_datetime IS NULL),
        ('pickup_location_id', pickup_location_id IS NULL),
        ('dropoff_location_id', dropoff_location_id IS NULL)
) AS required (column_name, is_missing)
WHERE is_missing
