SELECT round(tip_amount / nullif(fare_amount, 0) * 100 * 10) / 10 AS tip_pct, count(*) AS n_rows
FROM $valid_rows
GROUP BY ALL
