SELECT * FROM $int_zone_monthly_demand
