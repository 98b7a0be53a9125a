SELECT month, demand_tier, count(*) AS zones, min(trip_count) AS "least", max(trip_count) AS most
FROM $demand
GROUP BY ALL
