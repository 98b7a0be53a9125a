SELECT DISTINCT ON (trip_id)
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount,
    passenger_count, trip_distance, rate_code_id, payment_type, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge
FROM $raw_rows
ORDER BY trip_id, preference
