WITH solo AS (
    SELECT
        PULocationID, DOLocationID,
        count(*) OVER (
            PARTITION BY PULocationID, DOLocationID
            ORDER BY epoch_us(tpep_pickup_datetime)
            RANGE BETWEEN 300000000 PRECEDING AND 300000000 FOLLOWING
        ) - 1 AS partners
    FROM unique_trips
    WHERE passenger_count = 1 AND total_amount > 0 AND tpep_pickup_datetime IS NOT NULL
        AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT
    PULocationID, DOLocationID,
    count(*) AS solo_trips,
    (sum(partners) // 2)::BIGINT AS pair_count,
    count(*) FILTER (partners > 0) AS shareable_count
FROM solo
GROUP BY ALL
