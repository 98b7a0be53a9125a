SELECT demand.*, borough, zone FROM $int_zone_monthly_demand AS demand LEFT JOIN zone_lookup ON locationid = location_id
