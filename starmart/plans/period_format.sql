SELECT
    source_period,
    strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period,
    count(*) AS record_count,
    strftime(tpep_pickup_datetime, 'yellow_tripdata_%Y-%m.parquet') AS file_name
FROM trips
GROUP BY ALL
