WITH centred AS (
    SELECT
        pickup_location_id AS location_id,
        12 * year(month) + month(month) - avg(12 * year(month) + month(month)) OVER () AS d
    FROM $trips
),
zones AS (
    SELECT
        location_id, count(*) AS trips, fsum(d) AS t,
        sum(fsum(d * d)) OVER () AS s, count(*) / sum(count(*)) OVER () AS p
    FROM centred
    GROUP BY location_id
)
SELECT
    location_id,
    trips,
    t / nullif(s, 0) AS share_slope,
    t / nullif(sqrt(p * (1 - p) * s), 0) AS z_score,
    CASE WHEN z_score > 3 THEN 'rising' WHEN z_score < -3 THEN 'falling' ELSE 'steady' END AS trend
FROM zones
WHERE location_id IS NOT NULL
