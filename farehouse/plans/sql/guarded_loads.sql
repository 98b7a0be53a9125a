-- Every admitted row of every drop under each guard, with the stored maximum that its run meets.
WITH RECURSIVE admitted AS MATERIALIZED (
    SELECT guard, drop_number, arrived_at, raw.*
    FROM $raw_rows AS raw
    JOIN trip_files USING (filename)
    JOIN $drops USING (arrived_at)
    JOIN (SELECT unnest(['none', 'date_bound', 'file_month']) AS guard)
        ON CASE guard WHEN 'none' THEN true WHEN 'date_bound' THEN date_bounds_ok ELSE is_valid END
    WHERE fare_ok AND distance_ok AND time_order_ok AND pickup_datetime >= TIMESTAMP '2009-01-01'
),
runs AS (
    SELECT
        unnest(['none', 'date_bound', 'file_month']) AS guard,
        1::BIGINT AS drop_number,
        NULL::TIMESTAMP AS stored_until
    UNION ALL
    SELECT guard, drop_number + 1, greatest(stored_until, max(pickup_datetime))
    FROM runs
    LEFT JOIN admitted USING (guard, drop_number)
    WHERE drop_number < (SELECT count(*) FROM $drops)
    GROUP BY guard, drop_number, stored_until
)
SELECT *, stored_until IS NULL OR pickup_datetime > stored_until AS is_loaded
FROM admitted
JOIN runs USING (guard, drop_number)
