SELECT pickup_borough, count(*) AS trips FROM $named_trips GROUP BY ALL
