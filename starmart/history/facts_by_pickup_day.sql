SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) AS trip_count,
    count(DISTINCT source_period) AS source_months,
    count(*) FILTER (source_period > strftime(tpep_pickup_datetime, '%Y-%m')) AS late_trips,
    count(*) FILTER (source_period < strftime(tpep_pickup_datetime, '%Y-%m')) AS early_trips,
    sum(total_amount_cents)::BIGINT AS total_cents
FROM rich_trips
GROUP BY ALL
