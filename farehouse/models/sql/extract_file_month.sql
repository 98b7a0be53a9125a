SELECT coalesce(file_month, '') AS file_month, count(*) AS n_rows FROM $raw_rows GROUP BY ALL
