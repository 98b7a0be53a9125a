WITH gaps AS (
    SELECT
        date_trunc('month', pickup_datetime)::TIMESTAMP AS month,
        vendor_id,
        round(total_amount * 100)::BIGINT - list_sum([
            round(charge * 100)::BIGINT FOR charge IN [
                fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge, airport_fee
            ]
        ])::BIGINT AS gap
    FROM $valid_rows
)
SELECT
    month,
    vendor_id,
    count(*) AS valid_rows,
    count(*) - count(gap) AS no_total_rows,
    count(*) FILTER (gap != 0) AS mismatched_rows,
    coalesce(sum(gap), 0)::BIGINT AS net_gap_cents,
    first(gap ORDER BY frequency DESC, gap) FILTER (gap != 0) AS usual_gap_cents
FROM (SELECT *, count(*) OVER (PARTITION BY month, vendor_id, gap) AS frequency FROM gaps)
GROUP BY month, vendor_id
