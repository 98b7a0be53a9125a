SELECT
    trips.*,
    origin.borough AS pickup_borough,
    origin.zone AS pickup_zone,
    destination.borough AS dropoff_borough,
    destination.zone AS dropoff_zone
FROM $trips AS trips
LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup AS destination ON destination.locationid = dropoff_location_id
