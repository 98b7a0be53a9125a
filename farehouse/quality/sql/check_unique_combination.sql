SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    count(*) AS n_records, min(total_amount) AS least_total, max(total_amount) AS greatest_total
FROM $trips
GROUP BY ALL
HAVING count(*) > 1
