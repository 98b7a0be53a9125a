SELECT
    ['zone', 'borough', 'month', 'all'][1 + bit_count(grouping(month, pickup_borough, pickup_location_id))] AS grain,
    month,
    pickup_borough AS borough,
    pickup_location_id AS location_id,
    count(*) AS trips,
    round(coalesce(sum(fare_amount::DECIMAL(28, 8)), 0), 2)::DOUBLE AS fares,
    round(coalesce(sum(tip_amount::DECIMAL(28, 8)), 0), 2)::DOUBLE AS tips,
    round(coalesce(sum(tolls_amount::DECIMAL(28, 8)), 0), 2)::DOUBLE AS tolls,
    round(coalesce(sum(billed), 0), 2)::DOUBLE AS revenue
FROM $named_trips
GROUP BY ROLLUP (month, pickup_borough, pickup_location_id)
