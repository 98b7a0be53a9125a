WITH raw AS (
    SELECT arrived_at, count(*) AS n FROM trip_records JOIN trip_files USING (filename) GROUP BY ALL
),
loaded AS (
    SELECT loaded_at AS arrived_at, count(*) AS n, max(pickup_datetime) AS latest FROM $incremental_load GROUP BY ALL
)
SELECT
    arrived_at,
    files,
    coalesce(raw.n, 0) AS raw_rows,
    coalesce(loaded.n, 0) AS loaded_rows,
    sum(coalesce(loaded.n, 0)) OVER (ORDER BY arrived_at)::BIGINT AS stored_rows,
    max(latest) OVER (ORDER BY arrived_at) AS latest_pickup
FROM $drops
LEFT JOIN raw USING (arrived_at)
LEFT JOIN loaded USING (arrived_at)
