SELECT location_id, month, trip_count, demand_tier, valid_from, valid_to
FROM $histories
WHERE schedule = 'substantial_months'
