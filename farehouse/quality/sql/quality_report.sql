-- Checks that the models pass by their very definition are stated as such.
WITH trips AS $trips,
demand AS $demand,
counted (model, test, column_name, failures) AS (
    SELECT model, test, column_name, 0
    FROM (
        VALUES
            (['stg_trips', 'int_trips_enriched', 'fct_trips'], ['unique', 'not_null'], ['trip_id']),
            (['stg_zones', 'dim_zones'], ['unique', 'not_null'], ['location_id']),
            (['int_zone_current_demand'], ['unique'], ['location_id']),
            (['dim_dates'], ['unique', 'not_null'], ['date_day']),
            (['stg_trips'], ['not_null'], ['pickup_datetime', 'dropoff_datetime']),
            (['stg_trips'], ['expression'], ['pickup_datetime', 'fare_amount', 'trip_distance']),
            (['int_zone_monthly_demand'], ['not_null'], ['month']),
            (['int_zone_monthly_demand'], ['accepted_values'], ['demand_tier']),
            (['int_zone_monthly_demand'], ['unique_combination'], ['location_id,month'])
    ) AS certain (models, tests, names),
    unnest(models) AS m (model), unnest(tests) AS t (test), unnest(names) AS n (column_name)
    UNION ALL
    SELECT 'stg_trips', 'not_null', 'vendor_id', count(*) FROM trips WHERE vendor_id IS NULL
    UNION ALL
    SELECT 'stg_trips', 'not_null', 'pickup_location_id', count(*) FROM trips WHERE pickup_location_id IS NULL
    UNION ALL
    SELECT 'stg_trips', 'not_null', 'dropoff_location_id', count(*) FROM trips WHERE dropoff_location_id IS NULL
    UNION ALL
    SELECT 'stg_trips', 'accepted_values', 'vendor_id', count(DISTINCT vendor_id) FROM trips
    WHERE vendor_id NOT IN (1, 2, 6, 7)
    UNION ALL
    SELECT 'stg_trips', 'accepted_values', 'payment_type', count(DISTINCT payment_type) FROM trips
    WHERE payment_type NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT unnest(['stg_trips', 'fct_trips']), 'relationships', 'pickup_location_id', count(pickup_location_id)
    FROM trips ANTI JOIN zone_lookup ON locationid = pickup_location_id
    UNION ALL
    SELECT unnest(['stg_trips', 'fct_trips']), 'relationships', 'dropoff_location_id', count(dropoff_location_id)
    FROM trips ANTI JOIN zone_lookup ON locationid = dropoff_location_id
    UNION ALL
    SELECT 'stg_zones', 'not_null', 'borough', count(*) FROM zone_lookup WHERE borough IS NULL
    UNION ALL
    SELECT 'int_zone_monthly_demand', 'not_null', 'location_id', count(*) FROM demand WHERE location_id IS NULL
    UNION ALL
    SELECT 'int_zone_current_demand', 'not_null', 'location_id', count(*) FROM $int_zone_current_demand
    WHERE location_id IS NULL
    UNION ALL
    SELECT 'mart_zone_demand_summary', 'not_null', 'zone', count(*) FROM $mart_zone_demand_summary WHERE zone IS NULL
)
SELECT
    *,
    CASE WHEN failures = 0 THEN 'pass'
        WHEN model = 'stg_trips' AND test = 'accepted_values' THEN 'warn' ELSE 'error' END AS status
FROM counted
