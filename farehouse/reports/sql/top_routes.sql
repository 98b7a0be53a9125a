SELECT
    month,
    row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id)::INTEGER
        AS route_rank,
    pickup_location_id,
    dropoff_location_id,
    pickup_zone,
    dropoff_zone,
    count(*) AS trips,
    round(sum(billed), 2)::DOUBLE AS revenue
FROM $routed_trips
GROUP BY month, pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone
QUALIFY route_rank <= 20
