SELECT
    PULocationID, DOLocationID,
    (hour(tpep_pickup_datetime) // 6)::INT AS day_quarter,
    count(*) AS trip_count,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM rich_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND seconds > 0
GROUP BY ALL
