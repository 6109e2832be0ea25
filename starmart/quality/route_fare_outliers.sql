WITH priced AS (
    SELECT source_period, source_pos, PULocationID, DOLocationID, fare_amount_cents AS fare_cents
    FROM rich_trips
    WHERE fare_amount > 0 AND fare_amount <= 1e9
),
quartiles AS (
    SELECT
        PULocationID, DOLocationID,
        list_sort(list(fare_cents))[(count(*) + 3) // 4] AS q1_cents,
        list_sort(list(fare_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM priced
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT *
FROM priced
JOIN quartiles USING (PULocationID, DOLocationID)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
