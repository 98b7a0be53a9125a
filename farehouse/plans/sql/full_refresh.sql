WITH reloaded AS (
    SELECT DISTINCT trip_id, pickup_datetime, total_amount FROM $raw_rows
    WHERE fare_ok AND distance_ok AND time_order_ok AND file_month_ok
        AND pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2025-02-01'
)
SELECT
    date_trunc('month', coalesce(was.pickup_datetime, now.pickup_datetime))::TIMESTAMP AS month,
    count(was.trip_id) AS trips_before,
    count(now.trip_id) AS trips_after,
    count(*) FILTER (now.trip_id IS NULL) AS trips_removed,
    count(*) FILTER (was.trip_id IS NULL) AS trips_added,
    round(sum(coalesce(now.total_amount, 0)::DECIMAL(28, 8)), 2)::DOUBLE AS revenue_after
FROM $upsert_trip_revisions AS was
FULL JOIN reloaded AS now ON now.trip_id = was.trip_id
GROUP BY 1
