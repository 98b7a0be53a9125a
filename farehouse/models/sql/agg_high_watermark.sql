SELECT max(pickup_datetime) AS latest_pickup FROM $valid_rows
