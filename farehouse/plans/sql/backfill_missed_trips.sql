SELECT * FROM $stg_trips ANTI JOIN $incremental_load USING (trip_id)
