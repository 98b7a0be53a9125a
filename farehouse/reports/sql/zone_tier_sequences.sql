SELECT
    location_id,
    list(demand_tier ORDER BY valid_from) AS tiers,
    list(list_position(['Low', 'Medium', 'High'], demand_tier) ORDER BY valid_from) AS levels
FROM $replay_monthly_loads
GROUP BY location_id
