SELECT
    tiers[1] AS first_tier,
    tiers[-1] AS last_tier,
    count(*) AS zones,
    ['down', 'none', 'up'][2 + sign(levels[-1] - levels[1])] AS direction
FROM $zone_tier_sequences
GROUP BY ALL
