-- The tier history under each schedule of snapshots.
WITH demand AS (
    SELECT
        *,
        max(month_trips) OVER (ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS best
    FROM $demand
),
seen AS (
    SELECT 'record_months' AS schedule, month + INTERVAL 1 MONTH AS valid_from, * FROM demand
    WHERE month_trips > coalesce(best, 0)
    UNION ALL BY NAME
    SELECT 'substantial_months' AS schedule, month + INTERVAL 1 MONTH AS valid_from, * FROM demand
    WHERE 2 * month_trips >= coalesce(best, 0)
    UNION ALL BY NAME
    SELECT 'three_stamps' AS schedule, *
    FROM demand
    JOIN (SELECT unnest(['2024-03-01', '2024-07-01', '2025-01-01'])::TIMESTAMP AS valid_from) ON month < valid_from
    QUALIFY rank() OVER (PARTITION BY valid_from ORDER BY month_trips DESC, month) = 1
    UNION ALL BY NAME
    SELECT 'replayed_then_built' AS schedule, month + INTERVAL 1 MONTH AS valid_from, * FROM demand
    WHERE month_trips > coalesce(best, 0) AND month <= TIMESTAMP '2024-06-01'
    UNION ALL BY NAME
    SELECT 'replayed_then_built' AS schedule, TIMESTAMP '2025-01-01' AS valid_from, * FROM demand
    QUALIFY rank() OVER (ORDER BY month_trips DESC, month) = 1
    UNION ALL BY NAME
    SELECT 'every_drop' AS schedule, arrived_by AS valid_from, * FROM $demand_by_scope
    WHERE scope = 'arrived'
    QUALIFY rank() OVER (PARTITION BY arrived_by ORDER BY month_trips DESC, month) = 1
),
changes AS (
    SELECT * FROM seen
    WHERE location_id IS NOT NULL
    QUALIFY demand_tier IS DISTINCT FROM lag(demand_tier) OVER (PARTITION BY schedule, location_id ORDER BY valid_from)
)
SELECT
    schedule, location_id, month, trip_count, avg_fare, avg_trip_duration_minutes, demand_tier, valid_from,
    lead(valid_from) OVER (PARTITION BY schedule, location_id ORDER BY valid_from) AS valid_to
FROM changes
