SELECT
    pickup_location_id AS location_id,
    strftime(pickup_datetime, '%A') AS day_name,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS zone_share,
    avg(minutes) AS avg_minutes
FROM $trips
GROUP BY 1, 2, 3
