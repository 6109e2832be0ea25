SELECT
    source_period, source_pos,
    RatecodeID AS rate_code_id,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    payment_type AS payment_type_id
FROM trips
