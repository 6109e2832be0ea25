SELECT
    grouping(source_period, pickup_borough, payment_type_name)::INT AS rolled_up,
    source_period, pickup_borough, payment_type_name,
    count(*) AS trip_count,
    sum(total_amount_cents)::BIGINT AS total_cents
FROM rich_trips
GROUP BY CUBE (source_period, pickup_borough, payment_type_name)
HAVING count(*) > 0
