SELECT
    file_month AS export_month,
    count(*) AS trips,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup,
    min(trip_id) AS least_trip_id,
    max(trip_id) AS greatest_trip_id,
    round(sum(billed), 2)::DOUBLE AS revenue
FROM $trips
GROUP BY ALL
