-- Monthly demand over the staged trips, over those with revisions merged in, and over those arrived by each drop.
WITH sightings AS (
    SELECT 'staged' AS scope, NULL::TIMESTAMP AS arrived_by, * FROM $valid_rows
    UNION ALL BY NAME
    SELECT 'revised' AS scope, * FROM $source_rows WHERE is_valid
    UNION ALL BY NAME
    SELECT 'arrived' AS scope, drops.arrived_at AS arrived_by, valid.*
    FROM $valid_rows AS valid
    JOIN trip_files USING (filename)
    JOIN $drops AS drops ON drops.arrived_at >= trip_files.arrived_at
),
totals AS (
    SELECT
        scope,
        arrived_by,
        pickup_location_id AS location_id,
        date_trunc('month', pickup_datetime)::TIMESTAMP AS month,
        count(*) AS trip_count,
        (sum(fare_amount::DECIMAL(24, 6)) * 1000000)::HUGEINT AS fare_millionths,
        sum(epoch_us(dropoff_datetime) // 60000000 - epoch_us(pickup_datetime) // 60000000) AS minutes
    FROM (SELECT DISTINCT ON (scope, arrived_by, trip_id) * FROM sightings)
    GROUP BY ALL
)
SELECT
    scope,
    arrived_by,
    location_id,
    month,
    trip_count,
    ((fare_millionths + 5000 * trip_count) // (10000 * trip_count))::DOUBLE / 100 AS avg_fare,
    ((20 * minutes + trip_count) // (2 * trip_count))::DOUBLE / 10 AS avg_trip_duration_minutes,
    ['Low', 'Medium', 'High'][
        ntile(3) OVER (PARTITION BY scope, arrived_by, month ORDER BY trip_count, location_id NULLS LAST)
    ] AS demand_tier,
    sum(trip_count) OVER (PARTITION BY scope, arrived_by, month)::BIGINT AS month_trips
FROM totals
