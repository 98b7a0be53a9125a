-- One valid row per trip, with the measures that most reports need.
SELECT DISTINCT ON (trip_id)
    *,
    date_trunc('month', pickup_datetime)::TIMESTAMP AS month,
    epoch_us(dropoff_datetime) // 60000000 - epoch_us(pickup_datetime) // 60000000 AS minutes,
    round(tip_amount / nullif(fare_amount, 0) * 100 * 10) / 10 AS tip_pct,
    coalesce(total_amount, 0)::DECIMAL(28, 8) AS billed
FROM $valid_rows
ORDER BY trip_id, preference
