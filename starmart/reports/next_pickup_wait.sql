WITH waits AS (
    SELECT
        d.DOLocationID,
        hour(d.tpep_dropoff_datetime)::INT AS dropoff_hour,
        (epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime)) / 1e6 AS wait
    FROM unique_trips AS d
    ASOF LEFT JOIN unique_trips AS p
        ON p.PULocationID = d.DOLocationID AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime
    WHERE d.DOLocationID IS NOT NULL AND d.tpep_dropoff_datetime IS NOT NULL
)
SELECT
    DOLocationID, dropoff_hour,
    count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS served,
    avg(wait) FILTER (wait <= 3600) AS mean_wait_seconds
FROM waits
GROUP BY ALL
