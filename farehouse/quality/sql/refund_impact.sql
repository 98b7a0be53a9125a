WITH refunds AS (
    SELECT DISTINCT ON (trip_id) * FROM $raw_rows
    WHERE fare_amount < 0 AND date_bounds_ok AND file_month_ok
)
SELECT
    date_trunc('month', refunds.pickup_datetime)::TIMESTAMP AS month,
    count(*) AS refunds,
    count(trips.trip_id) AS refunded_trips,
    round(coalesce(sum(billed), 0), 2)::DOUBLE AS overstated_revenue
FROM refunds
LEFT JOIN $trips AS trips
    ON trips.vendor_id IS NOT DISTINCT FROM refunds.vendor_id
    AND trips.pickup_datetime = refunds.pickup_datetime
    AND trips.dropoff_datetime = refunds.dropoff_datetime
    AND trips.pickup_location_id IS NOT DISTINCT FROM refunds.pickup_location_id
    AND trips.dropoff_location_id IS NOT DISTINCT FROM refunds.dropoff_location_id
    AND trips.fare_amount = -refunds.fare_amount
    AND trips.total_amount = -refunds.total_amount
GROUP BY 1
