WITH issues AS (
    SELECT
        issued_at,
        trip_id,
        arg_min(staged, preference) AS now,
        lag(arg_min(staged, preference)) OVER (PARTITION BY trip_id ORDER BY issued_at NULLS FIRST) AS was
    FROM $source_rows
    WHERE is_valid
    GROUP BY issued_at, trip_id
)
SELECT
    issued_at,
    trip_id,
    CASE WHEN was IS NULL THEN 'insert' WHEN was IS DISTINCT FROM now THEN 'update' ELSE 'unchanged' END AS action,
    CASE WHEN action = 'update' THEN concat_ws(
        ',',
        if(was.passenger_count IS DISTINCT FROM now.passenger_count, 'passenger_count', NULL),
        if(was.trip_distance IS DISTINCT FROM now.trip_distance, 'trip_distance', NULL),
        if(was.rate_code_id IS DISTINCT FROM now.rate_code_id, 'rate_code_id', NULL),
        if(was.payment_type IS DISTINCT FROM now.payment_type, 'payment_type', NULL),
        if(was.extra IS DISTINCT FROM now.extra, 'extra', NULL),
        if(was.mta_tax IS DISTINCT FROM now.mta_tax, 'mta_tax', NULL),
        if(was.tip_amount IS DISTINCT FROM now.tip_amount, 'tip_amount', NULL),
        if(was.tolls_amount IS DISTINCT FROM now.tolls_amount, 'tolls_amount', NULL),
        if(was.improvement_surcharge IS DISTINCT FROM now.improvement_surcharge, 'improvement_surcharge', NULL),
        if(was.congestion_surcharge IS DISTINCT FROM now.congestion_surcharge, 'congestion_surcharge', NULL)
    ) END AS changed_columns
FROM issues
WHERE issued_at IS NOT NULL
