SELECT * EXCLUDE (scope, arrived_by) FROM $demand_by_scope WHERE scope = 'staged'
