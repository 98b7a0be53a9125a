WITH demand AS $demand,
cuts AS (
    SELECT month, min(trip_count) AS cut FROM demand WHERE demand_tier != 'Low' GROUP BY month, demand_tier
),
marked AS (
    SELECT
        *,
        EXISTS (SELECT 1 FROM cuts WHERE cuts.month = demand.month AND 10 * abs(trip_count - cut) <= cut) AS borderline
    FROM demand
    WHERE location_id IS NOT NULL
)
SELECT
    now.location_id,
    count(*) AS months,
    count(*) FILTER (now.borderline) AS borderline_months,
    count(*) FILTER (now.demand_tier != was.demand_tier) AS tier_changes,
    count(*) FILTER (now.demand_tier != was.demand_tier AND (now.borderline OR was.borderline)) AS borderline_changes
FROM marked AS now
ASOF LEFT JOIN marked AS was ON was.location_id = now.location_id AND was.month < now.month
GROUP BY now.location_id
