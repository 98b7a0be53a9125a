SELECT as_of, location_id, demand_tier, month, trip_count, valid_from, valid_to
FROM (SELECT unnest(['2024-01-15', '2024-04-01', '2024-08-15 12:00:00', '2025-06-01'])::TIMESTAMP AS as_of)
JOIN $replay_monthly_loads ON valid_from <= as_of AND (valid_to > as_of) IS NOT FALSE
