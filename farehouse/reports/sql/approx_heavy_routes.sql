SELECT pickup_location_id, dropoff_location_id, count(*) AS est_trips, sum(count(*)) OVER ()::BIGINT AS total_trips
FROM $routed_trips
GROUP BY 1, 2
QUALIFY est_trips > total_trips / 1000
