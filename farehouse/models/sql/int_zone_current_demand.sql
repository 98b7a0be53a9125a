SELECT * EXCLUDE (month_trips) FROM $demand QUALIFY rank() OVER (ORDER BY month_trips DESC, month) = 1
