SELECT *
FROM (
    SELECT
        unnest(['pickup_location_id', 'dropoff_location_id']) AS column_name,
        trip_id,
        unnest([pickup_location_id, dropoff_location_id]) AS location_id,
        pickup_datetime
    FROM $trips
)
ANTI JOIN zone_lookup ON locationid = location_id
WHERE location_id IS NOT NULL
