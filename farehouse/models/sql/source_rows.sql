-- Trip records and revisions under the staged names, with their id and the outcome of each validity rule.
WITH delivered AS (
    SELECT 'records' AS source, * FROM trip_records
    UNION ALL BY NAME
    SELECT 'revisions' AS source, * FROM trip_revisions
),
cleaned AS (
    SELECT
        source,
        issued_at,
        filename,
        nullif(regexp_extract(filename, 'yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet', 1), '') AS file_month,
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count,
        ratecodeid AS rate_code_id,
        store_and_fwd_flag,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        payment_type,
        if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
        if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
        if(isfinite(extra), extra, NULL) AS extra,
        if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
        if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
        if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
        if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
        if(isfinite(total_amount), total_amount, NULL) AS total_amount,
        if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
        if(isfinite(airport_fee), airport_fee, NULL) AS airport_fee
    FROM delivered
),
judged AS (
    SELECT
        *,
        [
            vendor_id::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR,
            pickup_location_id::VARCHAR, dropoff_location_id::VARCHAR,
            if(fare_amount = 0, '0.0', fare_amount::VARCHAR), if(total_amount = 0, '0.0', total_amount::VARCHAR)
        ] AS key_texts,
        (fare_amount >= 0) IS TRUE AS fare_ok,
        (trip_distance > 0) IS TRUE AS distance_ok,
        (dropoff_datetime > pickup_datetime) IS TRUE AS time_order_ok,
        (pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-01-01') IS TRUE AS date_bounds_ok,
        (left(pickup_datetime::VARCHAR, 7) = file_month) IS TRUE AS file_month_ok
    FROM cleaned
)
SELECT
    * EXCLUDE (key_texts),
    md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN key_texts], '-')) AS trip_id,
    fare_ok AND distance_ok AND time_order_ok AND date_bounds_ok AND file_month_ok AS is_valid,
    struct_pack(
        trip_id := trip_id, vendor_id := vendor_id, pickup_datetime := pickup_datetime,
        dropoff_datetime := dropoff_datetime, pickup_location_id := pickup_location_id,
        dropoff_location_id := dropoff_location_id, passenger_count := passenger_count,
        trip_distance := trip_distance, rate_code_id := rate_code_id, payment_type := payment_type,
        fare_amount := fare_amount, extra := extra, mta_tax := mta_tax, tip_amount := tip_amount,
        tolls_amount := tolls_amount, improvement_surcharge := improvement_surcharge,
        congestion_surcharge := congestion_surcharge, total_amount := total_amount
    ) AS staged,
    struct_pack(
        vendorid := vendor_id, tpep_pickup_datetime := pickup_datetime, tpep_dropoff_datetime := dropoff_datetime,
        passenger_count := passenger_count, trip_distance := trip_distance, ratecodeid := rate_code_id,
        store_and_fwd_flag := store_and_fwd_flag, pulocationid := pickup_location_id,
        dolocationid := dropoff_location_id, payment_type := payment_type, fare_amount := fare_amount, extra := extra,
        mta_tax := mta_tax, tip_amount := tip_amount, tolls_amount := tolls_amount,
        improvement_surcharge := improvement_surcharge, total_amount := total_amount,
        congestion_surcharge := congestion_surcharge, airport_fee := airport_fee
    ) AS record,
    -- Of rows that share a key, the one with the least preference is the trip.
    dense_rank() OVER (
        ORDER BY passenger_count, trip_distance, rate_code_id, payment_type, extra, mta_tax, tip_amount,
            tolls_amount, improvement_surcharge, congestion_surcharge
    ) AS preference
FROM judged
