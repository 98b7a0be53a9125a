SELECT
    trip_id, count(*) AS n_records, count(DISTINCT preference) AS n_variants, count(DISTINCT filename) AS n_files
FROM $valid_rows
GROUP BY trip_id
HAVING count(*) > 1
