SELECT
    month,
    pickup_borough,
    dropoff_borough,
    count(*) AS trips,
    round(sum(billed), 2)::DOUBLE AS revenue,
    avg(minutes) AS avg_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY month, pickup_borough) AS origin_share
FROM $named_trips
GROUP BY 1, 2, 3
