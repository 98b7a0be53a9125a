SELECT
    vendorid,
    if(isfinite(passenger_count), passenger_count, NULL) AS passenger_count,
    payment_type,
    if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
    if(isfinite(booking_fee), booking_fee, NULL) AS booking_fee,
    filename
FROM $named_files
