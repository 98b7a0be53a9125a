WITH sightings AS (
    SELECT filename, count(*) AS copies, count(*) OVER (PARTITION BY trip_id) AS files
    FROM $raw_rows
    GROUP BY filename, trip_id
)
SELECT
    filename,
    sum(copies)::BIGINT AS raw_rows,
    count(*) AS trips,
    count(*) FILTER (files > 1) AS shared_trips,
    count(*) FILTER (files = 1) AS exclusive_trips
FROM sightings
GROUP BY filename
