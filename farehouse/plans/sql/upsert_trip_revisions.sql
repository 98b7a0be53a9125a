SELECT unnest(staged), issued_at AS revised_at
FROM (
    SELECT DISTINCT ON (trip_id) * FROM $source_rows
    WHERE is_valid
    ORDER BY trip_id, issued_at DESC NULLS LAST, preference
)
