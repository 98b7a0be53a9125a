SELECT unnest(record) FROM $raw_rows SEMI JOIN $named_files USING (filename)
