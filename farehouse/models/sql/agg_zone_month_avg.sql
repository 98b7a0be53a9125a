SELECT location_id, month, avg_fare, avg_trip_duration_minutes FROM $demand
