WITH loads AS (
    SELECT * FROM $guarded_loads WHERE guard = 'file_month'
),
missed AS (
    SELECT
        min((epoch_us(stored_until) - epoch_us(pickup_datetime)) // 86400000000 + 1) AS lookback_days,
        any_value(coalesce(total_amount, 0)::DECIMAL(28, 8)) AS billed
    FROM loads
    GROUP BY trip_id
    HAVING NOT bool_or(is_loaded)
)
SELECT
    lookback_days,
    count(*) AS trips,
    round(sum(billed), 2)::DOUBLE AS revenue,
    sum(count(*)) OVER (ORDER BY lookback_days) / sum(count(*)) OVER () AS recovered_share
FROM missed
GROUP BY lookback_days
