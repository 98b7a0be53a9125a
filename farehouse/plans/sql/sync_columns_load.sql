WITH cleaned AS (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, payment_type,
        if(isfinite(passenger_count), passenger_count, NULL) AS passenger_count,
        if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
        if(isfinite(ratecodeid), ratecodeid, NULL) AS ratecodeid,
        if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
        if(isfinite(extra), extra, NULL) AS extra,
        if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
        if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
        if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
        if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
        if(isfinite(booking_fee), booking_fee, NULL) AS booking_fee,
        if(isfinite(total_amount), total_amount, NULL) AS total_amount
    FROM $valid_archive_rows
),
archived AS (
    SELECT DISTINCT ON (1)
        md5(array_to_string([
            coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
                vendorid::VARCHAR, tpep_pickup_datetime::VARCHAR, tpep_dropoff_datetime::VARCHAR,
                pulocationid::VARCHAR, dolocationid::VARCHAR,
                if(fare_amount = 0, '0.0', fare_amount::VARCHAR), if(total_amount = 0, '0.0', total_amount::VARCHAR)
            ]
        ], '-')) AS trip_id,
        *
    FROM cleaned
    ORDER BY
        trip_id, passenger_count, trip_distance, ratecodeid, payment_type, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, booking_fee
)
SELECT * FROM $stg_trips WHERE pickup_datetime > ALL (SELECT tpep_pickup_datetime FROM archived)
UNION ALL
SELECT
    trip_id, TRY_CAST(vendorid AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    TRY_CAST(if(passenger_count = floor(passenger_count), passenger_count, NULL) AS BIGINT),
    trip_distance,
    TRY_CAST(if(ratecodeid = floor(ratecodeid), ratecodeid, NULL) AS BIGINT),
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, NULL, total_amount
FROM archived
