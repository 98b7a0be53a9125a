SELECT
    filename,
    nullif(regexp_extract(filename, 'yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet', 1), '') AS file_month,
    count(*) AS raw_rows,
    sum(if(isfinite(passenger_count), passenger_count, 0))::DOUBLE AS passengers,
    count(*) FILTER (payment_type = 1) AS card_rows,
    count(*) FILTER (isfinite(congestion_surcharge)) AS congestion_rows,
    count(*) FILTER (isfinite(airport_fee)) AS airport_rows,
    count(*) FILTER (isfinite(booking_fee)) AS booking_rows,
    round(sum(if(isfinite(tip_amount), tip_amount, 0)::DECIMAL(28, 8)), 2)::DOUBLE AS tips
FROM $named_files
GROUP BY filename
