SELECT
    source_period, previous_period,
    count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') = previous_period) AS carried_over
FROM (
    SELECT
        *,
        strftime(try_cast(source_period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
            AS previous_period
    FROM trips
)
GROUP BY ALL
