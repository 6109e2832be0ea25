SELECT source_period, trip_id, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
FROM unique_trips
