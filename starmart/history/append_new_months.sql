SELECT
    row_number() OVER (ORDER BY source_period, trip_id) - 1 AS trip_key,
    source_period, trip_id, tpep_pickup_datetime,
    PULocationID AS pickup_location_id,
    total_amount
FROM unique_trips
