WITH trips AS $trips,
changes AS (
    SELECT unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS change FROM trips
    UNION ALL
    SELECT unnest(generate_series(min(pickup_datetime)::DATE, max(dropoff_datetime)::DATE, INTERVAL 1 DAY)), 0
    FROM trips
),
levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS under_way FROM changes GROUP BY moment
)
SELECT
    moment::DATE AS date_day,
    max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at,
    first(under_way ORDER BY moment) AS trips_at_midnight
FROM levels
GROUP BY 1
HAVING peak_trips > 0
