SELECT unnest(record), filename FROM $raw_rows WHERE date_bounds_ok
