SELECT strftime(pickup_datetime, '%A') AS day_name, count(*) AS n_rows FROM $valid_rows GROUP BY ALL
