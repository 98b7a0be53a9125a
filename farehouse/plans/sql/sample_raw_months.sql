SELECT file_month, trip_id, unnest(record), filename
FROM (
    SELECT * FROM $raw_rows
    WHERE file_month IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY file_month ORDER BY trip_id) <= 300
)
