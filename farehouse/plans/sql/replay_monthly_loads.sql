SELECT * EXCLUDE (schedule) FROM $histories WHERE schedule = 'record_months'
