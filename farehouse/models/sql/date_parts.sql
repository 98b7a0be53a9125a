SELECT
    year(pickup_datetime) AS year, month(pickup_datetime) AS month, day(pickup_datetime) AS day_of_month,
    count(*) AS n_rows
FROM $valid_rows
GROUP BY ALL
