SELECT
    source_period, airport_id, direction,
    count(*) AS trip_count,
    count(*) FILTER (RatecodeID IN (2, 3)) AS airport_rate_trips,
    sum(Airport_fee_cents)::BIGINT AS fee_cents,
    sum(total_amount_cents)::BIGINT AS total_cents
FROM rich_trips
UNPIVOT (airport_id FOR direction IN (PULocationID AS "from", DOLocationID AS "to"))
WHERE airport_id IN (SELECT LocationID FROM zones WHERE service_zone = 'Airfield')
GROUP BY ALL
