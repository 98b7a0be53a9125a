SELECT location_id, month, list_position(['Low', 'Medium', 'High'], demand_tier) AS third FROM $demand
