SELECT unnest(record), filename, array_to_string(failed, ',') AS reasons FROM $failed_rules WHERE NOT is_valid
