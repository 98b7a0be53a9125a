SELECT
    location_id,
    tiers[1] AS first_tier,
    tiers[-1] AS last_tier,
    len([i FOR i IN range(1, len(levels)) IF levels[i + 1] > levels[i]]) AS ups,
    len(tiers) - 1 - ups AS downs,
    ['stable', 'rising', 'falling', 'oscillating'][1 + sign(ups) + 2 * sign(downs)] AS pattern
FROM $zone_tier_sequences
