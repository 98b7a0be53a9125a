SELECT
    * EXCLUDE (schedule, valid_from, valid_to),
    md5(location_id || '-' || valid_from) AS scd_id,
    valid_from AS updated_at,
    valid_from,
    valid_to
FROM $histories
WHERE schedule = 'replayed_then_built'
