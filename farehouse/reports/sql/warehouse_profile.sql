SELECT *
FROM (
    SELECT
        count(*) AS total_trips, min(pickup_datetime)::DATE AS first_day, max(pickup_datetime)::DATE AS last_day,
        count(DISTINCT month) AS months_loaded
    FROM $trips
)
POSITIONAL JOIN (
    SELECT
        count(DISTINCT location_id) AS zones_tracked, count(*) AS versions,
        count(*) FILTER (valid_to IS NULL) AS open_versions
    FROM $replay_monthly_loads
)
