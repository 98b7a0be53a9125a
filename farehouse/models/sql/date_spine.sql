SELECT * FROM $trip_days
