WITH demand AS $demand
SELECT
    was.demand_tier AS from_tier,
    now.demand_tier AS to_tier,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY was.demand_tier) AS share
FROM demand AS now
JOIN demand AS was ON was.location_id = now.location_id AND was.month + INTERVAL 1 MONTH = now.month
GROUP BY 1, 2
