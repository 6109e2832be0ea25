SELECT
    RatecodeID AS rate_code_id,
    list_max([band FOR band IN [0, 1, 2, 5, 10, 20] IF band <= trip_distance]) AS distance_band,
    rate_code_name,
    count(*) AS trip_count,
    avg(fare_amount) AS mean_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM rich_trips
WHERE fare_amount > 0 AND fare_amount <= 1e9 AND trip_distance > 0 AND trip_distance <= 1e9
GROUP BY ALL
