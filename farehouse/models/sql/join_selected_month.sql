SELECT * FROM $int_zone_monthly_demand QUALIFY month = max(month) OVER ()
