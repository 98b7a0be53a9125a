SELECT
    row_number() OVER (ORDER BY len(tiers) DESC, location_id)::INTEGER AS change_rank,
    location_id,
    zone,
    borough,
    len(tiers) - 1 AS changes,
    array_to_string(tiers, ' -> ') AS tier_path
FROM $zone_tier_sequences
LEFT JOIN zone_lookup ON locationid = location_id
WHERE len(tiers) > 1
QUALIFY change_rank <= 3
