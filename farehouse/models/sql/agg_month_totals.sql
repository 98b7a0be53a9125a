SELECT month, count(*) AS total_trips FROM $trips GROUP BY month
