WITH ends AS (
    SELECT PULocationID AS location_id, tpep_pickup_datetime AS moment, FALSE AS arrives
    FROM unique_trips
    UNION ALL
    SELECT DOLocationID, tpep_dropoff_datetime, TRUE
    FROM unique_trips
),
hours AS (
    SELECT
        location_id,
        date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (NOT arrives) AS departures,
        count(*) FILTER (arrives) AS arrivals
    FROM ends
    WHERE location_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (sum(arrivals - departures) OVER (
        PARTITION BY location_id, hour_start::DATE ORDER BY hour_start
    ))::BIGINT AS day_balance
FROM hours
