SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    PULocationID AS pickup_location_id,
    pickup_borough AS pickup_location_borough,
    pickup_zone AS pickup_location_zone,
    count(*) AS trip_count,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    sum(fare_amount_cents)::BIGINT AS fare_cents,
    sum(tip_amount_cents)::BIGINT AS tip_cents,
    sum(total_amount_cents)::BIGINT AS total_cents
FROM rich_trips
GROUP BY ALL
