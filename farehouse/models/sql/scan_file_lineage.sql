SELECT filename, count(*) AS raw_rows, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM $raw_rows
SEMI JOIN $named_files USING (filename)
GROUP BY filename
