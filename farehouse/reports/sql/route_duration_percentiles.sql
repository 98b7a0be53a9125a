SELECT
    pickup_location_id,
    dropoff_location_id,
    isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18) AS is_rush,
    count(*) AS trips,
    list(minutes ORDER BY minutes)[ceil(count(*) * 50 / 100)::BIGINT] AS p50_minutes,
    list(minutes ORDER BY minutes)[ceil(count(*) * 90 / 100)::BIGINT] AS p90_minutes,
    list(minutes ORDER BY minutes)[ceil(count(*) * 99 / 100)::BIGINT] AS p99_minutes
FROM $routed_trips
GROUP BY 1, 2, 3
