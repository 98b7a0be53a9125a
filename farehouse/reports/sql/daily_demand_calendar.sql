WITH trips AS $named_trips,
grid AS (
    SELECT
        borough,
        unnest((SELECT list(date_day) FROM $trip_days WHERE date_day BETWEEN '2023-01-01' AND '2025-12-30')) AS date_day
    FROM (SELECT DISTINCT pickup_borough AS borough FROM trips)
)
SELECT
    date_day,
    borough,
    strftime(date_day, '%A') AS day_name,
    isodow(date_day) > 5 AS is_weekend,
    count(trip_id) AS trips,
    round(coalesce(sum(billed), 0), 2)::DOUBLE AS revenue,
    avg(count(trip_id)) OVER (PARTITION BY borough ORDER BY date_day ROWS 6 PRECEDING) AS avg_trips_7d
FROM grid
LEFT JOIN trips ON pickup_borough IS NOT DISTINCT FROM borough AND pickup_datetime::DATE = date_day
GROUP BY date_day, borough
