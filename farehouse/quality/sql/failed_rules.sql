SELECT
    *,
    [
        name FOR name IN [
            if(fare_ok, NULL, 'fare'),
            if(distance_ok, NULL, 'distance'),
            if(time_order_ok, NULL, 'time_order'),
            if(date_bounds_ok, NULL, 'date_bounds'),
            if(file_month_ok, NULL, 'file_month')
        ] IF name IS NOT NULL
    ] AS failed
FROM $raw_rows
