SELECT unnest(staged) FROM $trips
