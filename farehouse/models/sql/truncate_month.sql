SELECT (file_month || '-01')::TIMESTAMP AS month, count(*) AS n_rows FROM $valid_rows GROUP BY ALL
