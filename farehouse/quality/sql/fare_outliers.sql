WITH trips AS (
    SELECT *, round(fare_amount * 100) AS cents FROM $trips
),
routes AS (
    SELECT
        pickup_location_id,
        dropoff_location_id,
        count(*) AS route_trips,
        list(cents ORDER BY cents)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(cents ORDER BY cents)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM trips
    GROUP BY ALL
)
SELECT
    trip_id, pickup_location_id, dropoff_location_id, fare_amount, route_trips,
    q1 / 100 AS q1_fare, q3 / 100 AS q3_fare, if(cents > q3, 'high', 'low') AS side
FROM trips
JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE route_trips >= 10 AND q3 > q1 AND cents NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
