SELECT
    pickup_date, pickup_location_id,
    CASE WHEN old_trips = 0 THEN 'inserted' WHEN new_trips = 0 THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    old_trips, new_trips, old_cents, new_cents
FROM (
    SELECT
        tpep_pickup_datetime::DATE AS pickup_date,
        PULocationID AS pickup_location_id,
        count(*) FILTER (NOT is_latest) AS old_trips,
        count(*) FILTER (is_latest) AS new_trips,
        sum(if(is_latest, 0, cents))::BIGINT AS old_cents,
        sum(if(is_latest, cents, 0))::BIGINT AS new_cents
    FROM (
        SELECT *, if(abs(total_amount) <= 1e9, round(total_amount * 100), 0)::BIGINT AS cents
        FROM trips_before_and_after
    )
    GROUP BY ALL
)
WHERE old_trips <> new_trips OR old_cents <> new_cents
