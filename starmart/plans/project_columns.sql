SELECT
    source_period, source_pos, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM records
