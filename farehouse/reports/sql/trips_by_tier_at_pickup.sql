WITH history AS $replay_monthly_loads
SELECT
    trips.month,
    coalesce(origin.demand_tier, 'Untracked') AS pickup_tier,
    coalesce(destination.demand_tier, 'Untracked') AS dropoff_tier,
    count(*) AS trips,
    round(sum(billed), 2)::DOUBLE AS revenue
FROM $trips AS trips
ASOF LEFT JOIN history AS origin
    ON origin.location_id = pickup_location_id AND origin.valid_from <= pickup_datetime
ASOF LEFT JOIN history AS destination
    ON destination.location_id = dropoff_location_id AND destination.valid_from <= pickup_datetime
GROUP BY ALL
