-- Every day from the earliest pickup through the latest.
SELECT unnest(generate_series(min(pickup_datetime::DATE), max(pickup_datetime::DATE), INTERVAL 1 DAY))::DATE AS date_day
FROM $valid_rows
