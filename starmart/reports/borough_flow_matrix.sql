WITH flows AS (
    SELECT
        pickup_borough, dropoff_borough,
        count(*) AS trip_count,
        sum(total_amount_cents)::BIGINT AS total_cents
    FROM rich_trips
    GROUP BY ALL
)
SELECT
    f.pickup_borough, f.dropoff_borough, f.trip_count,
    f.trip_count / sum(f.trip_count) OVER (PARTITION BY f.pickup_borough) AS origin_share,
    coalesce(back.trip_count, 0) AS return_trips,
    f.total_cents
FROM flows AS f
LEFT JOIN flows AS back
    ON back.pickup_borough IS NOT DISTINCT FROM f.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM f.pickup_borough
