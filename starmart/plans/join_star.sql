SELECT
    source_period, trip_id, VendorID,
    record_times.* EXCLUDE (source_period, source_pos),
    RatecodeID AS rate_code_id, rate_code_name,
    store_and_fwd_flag,
    PULocationID AS pickup_location_id,
    pickup_borough AS pickup_location_borough,
    pickup_zone AS pickup_location_zone,
    DOLocationID AS dropoff_location_id,
    dropoff_borough AS dropoff_location_borough,
    dropoff_zone AS dropoff_location_zone,
    payment_type AS payment_type_id, payment_type_name,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
    5 AS dimensions_matched
FROM rich_trips
JOIN record_times USING (source_period, source_pos)
