WITH accepted AS (
    SELECT * EXCLUDE (source_pos), min(source_pos) AS source_pos
    FROM conformed_records
    WHERE source_period NOT IN (
        SELECT source_period FROM conformed_records WHERE bad_columns IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    source_period,
    row_number() OVER (PARTITION BY source_period ORDER BY source_pos) - 1 AS trip_id,
    VendorID,
    trip_id AS datetime_id,
    RatecodeID AS rate_code_id,
    store_and_fwd_flag,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    payment_type AS payment_type_id,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM accepted
