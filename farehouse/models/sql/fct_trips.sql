SELECT unnest(staged), minutes AS trip_duration_minutes, tip_pct FROM $trips
