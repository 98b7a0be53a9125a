SELECT
    filename,
    file_month,
    count(*) AS raw_rows,
    count(*) - count(pickup_datetime) AS undated_rows,
    if(file_month IS NULL, NULL, count(*) FILTER (left(pickup_datetime::VARCHAR, 7) < file_month)) AS early_rows,
    if(file_month IS NULL, NULL, count(*) FILTER (left(pickup_datetime::VARCHAR, 7) > file_month)) AS future_rows,
    max(pickup_datetime) FILTER (file_month_ok) AS last_in_month,
    max(pickup_datetime) AS last_pickup,
    (epoch_us(last_pickup) - epoch_us(last_in_month)) // 1000000 AS push_seconds
FROM $raw_rows
GROUP BY filename, file_month
