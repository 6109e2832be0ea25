SELECT
    pickup_borough,
    (isodow(tpep_pickup_datetime) - 1)::INT AS pickup_weekday,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS borough_share,
    (rank() OVER (PARTITION BY pickup_borough ORDER BY count(*) DESC))::INT AS busy_rank
FROM rich_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY pickup_borough, pickup_weekday, pickup_hour
