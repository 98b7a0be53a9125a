-- The valid rows of listed files, each with the latest valid pickup of all earlier drops.
WITH arrived AS (
    SELECT * FROM $valid_rows JOIN trip_files USING (filename)
),
drops AS (
    SELECT
        arrived_at,
        max(max(pickup_datetime)) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM arrived
    GROUP BY arrived_at
)
SELECT * FROM arrived JOIN drops USING (arrived_at)
