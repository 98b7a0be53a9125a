SELECT * FROM $raw_rows WHERE is_valid
