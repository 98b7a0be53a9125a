SELECT * EXCLUDE (month_trips) FROM $demand
