SELECT month, zone, borough, trip_count, avg_fare, avg_trip_duration_minutes, demand_tier
FROM $demand
LEFT JOIN zone_lookup ON locationid = location_id
ORDER BY month, trip_count DESC
