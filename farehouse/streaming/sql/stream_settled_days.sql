WITH arrived AS $arrived_rows
SELECT
    vendor_id,
    pickup_datetime::DATE AS date_day,
    count(*) AS valid_rows,
    round(sum(coalesce(total_amount, 0)::DECIMAL(28, 8)), 2)::DOUBLE AS billed
FROM arrived
WHERE (latest IS NULL OR date_day + 1 > latest - INTERVAL 32 DAY)
    AND date_day + 1 <= (SELECT max(pickup_datetime) FROM arrived) - INTERVAL 32 DAY
GROUP BY ALL
