SELECT left(pickup_datetime::VARCHAR, 7) AS pickup_month, count(*) AS n_rows FROM $raw_rows GROUP BY ALL
