SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount > 0) AS charge_rows,
    count(*) FILTER (total_amount < 0) AS reversal_rows
FROM $raw_rows
GROUP BY ALL
HAVING charge_rows > 0 AND reversal_rows > 0
