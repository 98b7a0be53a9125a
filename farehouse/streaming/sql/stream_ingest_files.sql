SELECT unnest(staged), filename FROM $valid_rows
