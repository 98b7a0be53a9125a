WITH cells AS (
    FROM (
        SELECT
            file_month,
            COLUMNS(* EXCLUDE (file_month, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
        FROM (SELECT file_month, unnest(record) FROM $raw_rows)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
)
SELECT
    file_month,
    column_name,
    count(*) AS raw_rows,
    count(*) - count(cell) AS null_rows,
    count(*) FILTER (cell = 0) AS zero_rows,
    count(*) FILTER (cell < 0) AS negative_rows,
    count(DISTINCT cell) AS distinct_values,
    min(cell) AS min_value,
    max(cell) AS max_value
FROM cells
GROUP BY file_month, column_name
