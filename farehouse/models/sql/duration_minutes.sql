SELECT epoch_us(dropoff_datetime) // 60000000 - epoch_us(pickup_datetime) // 60000000 AS minutes, count(*) AS n_rows
FROM $valid_rows
GROUP BY ALL
