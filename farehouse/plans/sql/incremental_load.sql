SELECT unnest(arg_min(staged, preference)), arrived_at AS loaded_at
FROM $guarded_loads
WHERE guard = 'file_month' AND is_loaded
GROUP BY trip_id, arrived_at
