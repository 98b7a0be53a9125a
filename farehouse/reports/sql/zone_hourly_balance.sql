SELECT
    location_id,
    hour_start,
    count(*) FILTER (change = -1) AS departures,
    count(*) FILTER (change = 1) AS arrivals,
    sum(change)::BIGINT AS net_inflow,
    sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM (
    SELECT
        unnest([pickup_location_id, dropoff_location_id]) AS location_id,
        date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) AS hour_start,
        unnest([-1, 1]) AS change
    FROM $trips
)
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
