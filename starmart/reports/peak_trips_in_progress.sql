WITH rides AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM unique_trips
    WHERE pickup < dropoff AND epoch_us(dropoff) - epoch_us(pickup) <= 86400000000
),
days AS (
    SELECT calendar_date, count(*) AS active_trips
    FROM (
        SELECT unnest(list_distinct([pickup::DATE, (dropoff - INTERVAL 1 MICROSECOND)::DATE]))
            AS calendar_date
        FROM rides
    )
    GROUP BY calendar_date
),
levels AS (
    SELECT moment, (sum(change) OVER (ORDER BY moment))::BIGINT AS under_way
    FROM (
        SELECT pickup AS moment, 1 AS change FROM rides
        UNION ALL SELECT dropoff, -1 FROM rides
        UNION ALL SELECT calendar_date::TIMESTAMP, 0 FROM days
    )
)
SELECT calendar_date, under_way AS peak_trips, moment AS peak_at, active_trips
FROM days
JOIN levels ON moment::DATE = calendar_date
QUALIFY row_number() OVER (PARTITION BY calendar_date ORDER BY under_way DESC, moment) = 1
