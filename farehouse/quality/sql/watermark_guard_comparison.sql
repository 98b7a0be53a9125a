WITH fates AS (
    SELECT *, min(arrived_at) FILTER (is_loaded) OVER (PARTITION BY guard, trip_id) AS stored_since FROM $guarded_loads
),
runs AS (
    SELECT unnest(['none', 'date_bound', 'file_month']) AS guard, arrived_at FROM $drops
)
SELECT
    guard,
    arrived_at,
    count(DISTINCT trip_id) FILTER (is_loaded) AS loaded_trips,
    max(max(pickup_datetime) FILTER (is_loaded)) OVER (PARTITION BY guard ORDER BY arrived_at) AS latest_pickup,
    count(DISTINCT trip_id) FILTER (is_valid AND (stored_since IS NULL OR stored_since > arrived_at)) AS lost_trips
FROM runs
LEFT JOIN fates USING (guard, arrived_at)
GROUP BY guard, arrived_at
