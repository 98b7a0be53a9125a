WITH trips AS $trips,
daily AS (
    SELECT grid.vendor_id, date_day, count(trip_id) AS trips
    FROM (SELECT DISTINCT vendor_id, date_day FROM (SELECT DISTINCT vendor_id FROM trips), $trip_days) AS grid
    LEFT JOIN trips ON trips.vendor_id IS NOT DISTINCT FROM grid.vendor_id AND pickup_datetime::DATE = date_day
    GROUP BY ALL
),
expected AS (
    SELECT *, if(count(*) OVER earlier = 4, median(trips::DOUBLE) OVER earlier, NULL) AS expected_trips
    FROM daily
    WINDOW earlier AS
        (PARTITION BY vendor_id, isodow(date_day) ORDER BY date_day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN coalesce(expected_trips, 0) < 5 THEN 'unjudged'
        WHEN trips < expected_trips / 2 THEN 'low'
        WHEN trips > expected_trips * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM expected
