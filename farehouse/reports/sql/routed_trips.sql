SELECT * FROM $named_trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
