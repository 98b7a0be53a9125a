SELECT
    month,
    count(*) AS expected_trips,
    count(loaded_at) AS loaded_trips,
    count(*) - count(loaded_at) AS missing_trips,
    round(sum(if(loaded_at IS NULL, billed, 0)), 2)::DOUBLE AS missing_revenue,
    count(DISTINCT trips.pickup_datetime::DATE) - count(DISTINCT loaded.pickup_datetime::DATE) AS empty_days,
    CASE WHEN missing_trips = 0 THEN 'complete' WHEN loaded_trips = 0 THEN 'absent' ELSE 'partial' END AS status
FROM $trips AS trips
LEFT JOIN $incremental_load AS loaded USING (trip_id)
GROUP BY month
