SELECT
    source_period, pickup_borough,
    (row_number() OVER (
        PARTITION BY source_period, pickup_borough
        ORDER BY count(*) DESC, PULocationID, DOLocationID
    ))::INT AS route_rank,
    PULocationID, DOLocationID, pickup_zone, dropoff_zone,
    count(*) AS trip_count
FROM rich_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY source_period, pickup_borough, PULocationID, DOLocationID, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
