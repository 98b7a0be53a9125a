SELECT location_id, month, trip_count FROM $demand
