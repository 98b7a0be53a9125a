WITH demand AS $demand,
compared AS (
    SELECT
        now.month,
        unnest(['tier', 'tier_count', 'tier_count_fare']) AS column_set,
        unnest([
            now.demand_tier != was.demand_tier,
            now.demand_tier != was.demand_tier OR now.trip_count != was.trip_count,
            now.demand_tier != was.demand_tier OR now.trip_count != was.trip_count OR now.avg_fare != was.avg_fare
        ]) AS changed
    FROM demand AS now
    JOIN demand AS was ON was.location_id = now.location_id AND was.month + INTERVAL 1 MONTH = now.month
)
SELECT
    month, column_set, count(*) AS compared_zones, count(*) FILTER (changed) AS changed_zones,
    changed_zones / compared_zones AS changed_share
FROM compared
GROUP BY month, column_set
