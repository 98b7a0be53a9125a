SELECT
    TRY_CAST(file_month || '-01' AS DATE) AS first_day,
    TRY_CAST(file_month || '-01' AS TIMESTAMP) AS first_instant,
    count(*) AS n_rows
FROM $raw_rows
GROUP BY ALL
