SELECT
    strftime(hour_start, '%Y%m%d%H')::BIGINT AS hour_id,
    hour_start,
    hour(hour_start)::INT AS hour_of_day,
    day(hour_start)::INT AS day_of_month,
    month(hour_start)::INT AS month_no,
    year(hour_start)::INT AS year_no,
    (isodow(hour_start) - 1)::INT AS weekday_no,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs
FROM (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, TRUE AS is_pickup
    FROM unique_trips
    UNION ALL
    SELECT date_trunc('hour', tpep_dropoff_datetime), FALSE
    FROM unique_trips
)
WHERE hour_start IS NOT NULL
GROUP BY hour_start
