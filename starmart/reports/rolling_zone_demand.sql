WITH counted AS (
    SELECT LocationID, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS pickups
    FROM unique_trips
    JOIN zones ON LocationID = PULocationID
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = source_period
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM counted
),
weeks AS (
    SELECT
        LocationID, pickup_date,
        coalesce(pickups, 0) AS trip_count,
        (sum(coalesce(pickups, 0)) OVER (
            PARTITION BY LocationID ORDER BY pickup_date ROWS 6 PRECEDING
        ))::BIGINT AS week_trips
    FROM (SELECT LocationID, pickup_date FROM zones, days)
    LEFT JOIN counted USING (LocationID, pickup_date)
)
SELECT
    *,
    week_trips / nullif(lag(week_trips, 7) OVER (PARTITION BY LocationID ORDER BY pickup_date), 0)
        AS week_growth
FROM weeks
