SELECT * EXCLUDE (source, issued_at) FROM $source_rows WHERE source = 'records'
