SELECT * FROM $int_zone_monthly_demand ORDER BY month, trip_count DESC
