SELECT (isodow(pickup_datetime) > 5) IS TRUE AS is_weekend, count(*) AS n_rows FROM $raw_rows GROUP BY ALL
