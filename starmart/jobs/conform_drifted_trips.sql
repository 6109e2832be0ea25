SELECT
    source_period, source_pos, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, RatecodeID, payment_type, Airport_fee, bad_columns
FROM conformed_records
