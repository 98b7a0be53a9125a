SELECT * EXCLUDE (trip_id) FROM (SELECT unnest(staged) FROM $raw_rows)
