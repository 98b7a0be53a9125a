SELECT
    rule,
    count(failed) AS rejected_rows,
    count(*) FILTER (len(failed) = 1) AS sole_rows,
    (SELECT count(*) FROM trip_records) AS raw_rows,
    count(failed) / (SELECT nullif(count(*), 0) FROM trip_records) AS rejected_share
FROM (SELECT unnest(['fare', 'distance', 'time_order', 'date_bounds', 'file_month', 'any']) AS rule)
LEFT JOIN (SELECT unnest(failed || ['any']) AS rule, failed FROM $failed_rules WHERE NOT is_valid) USING (rule)
GROUP BY rule
