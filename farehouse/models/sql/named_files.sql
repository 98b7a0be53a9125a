-- The rows of current and archived files that are named like trip files.
SELECT * FROM (SELECT * FROM trip_archive UNION ALL BY NAME SELECT * FROM trip_records)
WHERE split_part(filename, '/', -1) GLOB 'yellow_tripdata_*.parquet'
