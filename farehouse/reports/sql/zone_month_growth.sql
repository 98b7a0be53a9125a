WITH demand AS (
    SELECT * FROM $demand WHERE location_id IS NOT NULL
),
grid AS (
    SELECT
        location_id,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM demand)) AS month
    FROM (SELECT DISTINCT location_id FROM demand)
),
filled AS (
    SELECT location_id, month, coalesce(trip_count, 0) AS trips FROM grid LEFT JOIN demand USING (location_id, month)
)
SELECT
    *,
    lag(trips) OVER (PARTITION BY location_id ORDER BY month) AS previous_trips,
    (trips - previous_trips) / nullif(previous_trips, 0) AS growth,
    sum(trips) OVER (PARTITION BY location_id, year(month) ORDER BY month)::BIGINT AS year_to_date,
    rank() OVER (PARTITION BY month ORDER BY trips DESC)::INTEGER AS demand_rank
FROM filled
