SELECT month, sum(trip_count)::BIGINT AS total_trips FROM $int_zone_current_demand GROUP BY month
