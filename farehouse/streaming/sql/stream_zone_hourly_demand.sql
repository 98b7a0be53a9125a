SELECT
    pickup_location_id AS location_id,
    date_trunc('hour', pickup_datetime) AS hour_start,
    pickup_zone AS zone,
    pickup_borough AS borough,
    count(*) AS trips,
    round(sum(billed), 2)::DOUBLE AS revenue
FROM $named_trips
GROUP BY ALL
