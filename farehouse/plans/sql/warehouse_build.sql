WITH sizes AS (
    SELECT unnest(['stg_trips', 'int_trips_enriched', 'fct_trips']) AS model, count(*) AS row_count, count(*) AS trips
    FROM $trips
    UNION ALL
    SELECT unnest(['stg_zones', 'dim_zones']), count(*), NULL FROM zone_lookup
    UNION ALL
    SELECT 'dim_dates', DATE '2025-12-31' - DATE '2023-01-01', NULL
    UNION ALL
    SELECT unnest(['int_zone_monthly_demand', 'mart_zone_demand_summary']), count(*), coalesce(sum(trip_count), 0)
    FROM $demand
    UNION ALL
    SELECT 'int_zone_current_demand', count(*), coalesce(sum(trip_count), 0) FROM $int_zone_current_demand
    UNION ALL
    SELECT 'zone_demand_tier_snapshot', count(*), coalesce(sum(trip_count), 0) FROM $int_zone_current_demand
    WHERE location_id IS NOT NULL
)
SELECT model, if(model = 'stg_zones' OR model LIKE 'int%', 'view', 'table') AS kind, row_count, trips::BIGINT AS trips
FROM sizes
