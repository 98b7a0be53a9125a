SELECT arrived_at, row_number() OVER (ORDER BY arrived_at) AS drop_number, count(*) AS files
FROM trip_files
GROUP BY arrived_at
