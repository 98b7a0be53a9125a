SELECT round(trip_distance, 1) AS miles, count(*) AS n_rows FROM $valid_rows GROUP BY ALL
