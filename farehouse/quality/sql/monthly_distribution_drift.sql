WITH binned AS (
    SELECT
        month,
        unnest(['fare', 'distance', 'minutes']) AS measure,
        least(floor(unnest([fare_amount / 5, trip_distance, minutes / 5])), 20) AS bin
    FROM $trips
),
shares AS (
    SELECT
        month, measure, wanted, count(*) AS trips,
        (count(*) FILTER (bin = wanted) + 0.5) / (count(*) + 10.5) AS share
    FROM binned, range(21) AS bins (wanted)
    GROUP BY month, measure, wanted
)
SELECT
    now.month, now.measure, now.trips, was.trips AS previous_trips,
    sum((now.share - was.share) * ln(now.share / was.share)) AS psi
FROM shares AS now
JOIN shares AS was ON was.month + INTERVAL 1 MONTH = now.month AND was.measure = now.measure AND was.wanted = now.wanted
GROUP BY ALL
