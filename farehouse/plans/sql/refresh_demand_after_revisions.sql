SELECT
    now.* EXCLUDE (scope, arrived_by, month_trips),
    was.trip_count AS previous_trip_count,
    was.demand_tier AS previous_tier
FROM $demand_by_scope AS now
LEFT JOIN $demand AS was ON was.month = now.month AND was.location_id IS NOT DISTINCT FROM now.location_id
WHERE now.scope = 'revised'
