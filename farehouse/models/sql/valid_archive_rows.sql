SELECT * FROM trip_archive
WHERE isfinite(fare_amount) AND fare_amount >= 0
    AND isfinite(trip_distance) AND trip_distance > 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-01-01'
    AND left(tpep_pickup_datetime::VARCHAR, 7)
        = regexp_extract(filename, 'yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet', 1)
