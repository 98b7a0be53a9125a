WITH trips AS $trips,
unlisted AS (
    SELECT 'vendor_id' AS column_name, vendor_id::BIGINT AS bad_value, pickup_datetime FROM trips
    WHERE vendor_id NOT IN (1, 2, 6, 7)
    UNION ALL
    SELECT 'payment_type', payment_type, pickup_datetime FROM trips
    WHERE payment_type NOT BETWEEN 0 AND 6
)
SELECT
    column_name, bad_value, count(*) AS n_records,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, 'warn' AS severity
FROM unlisted
GROUP BY column_name, bad_value
