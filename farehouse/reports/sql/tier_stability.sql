SELECT
    stability,
    count(tiers) AS zones,
    coalesce(sum(len(tiers)), 0)::BIGINT AS versions,
    floor(1000 * count(tiers) / nullif(sum(count(tiers)) OVER (), 0) + 0.5) / 10 AS zone_pct
FROM (SELECT unnest(['stable', 'changed']) AS stability)
LEFT JOIN $zone_tier_sequences ON stability = if(len(tiers) = 1, 'stable', 'changed')
GROUP BY stability
