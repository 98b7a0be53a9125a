SELECT unnest(record), count(*) AS copies, count(DISTINCT filename) AS files
FROM $raw_rows
GROUP BY record
HAVING count(*) > 1
