SELECT * FROM $project_subset WHERE pickup_datetime > (SELECT max(tpep_pickup_datetime) FROM $valid_archive_rows)
