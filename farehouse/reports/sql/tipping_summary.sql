SELECT
    payment_type,
    CASE
        WHEN trip_distance >= 10 THEN '10_plus'
        WHEN trip_distance >= 5 THEN '5_to_10'
        WHEN trip_distance >= 2 THEN '2_to_5'
        ELSE 'under_2'
    END AS distance_band,
    count(*) AS trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    avg(tip_pct) AS avg_tip_pct,
    median(tip_pct) AS median_tip_pct
FROM $trips
WHERE tip_pct IS NOT NULL
GROUP BY 1, 2
