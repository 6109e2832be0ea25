WITH ranked AS (
    SELECT
        source_period, source_pos, total_amount,
        struct_pack(
            source_period, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
            PULocationID, DOLocationID
        ) AS ride,
        row_number() OVER (PARTITION BY ride, total_amount ORDER BY source_pos) AS turn
    FROM unique_trips
)
SELECT r.source_period, r.source_pos AS reversal_pos, c.source_pos AS charge_pos, r.total_amount
FROM ranked AS r
LEFT JOIN ranked AS c
    ON c.ride IS NOT DISTINCT FROM r.ride AND c.total_amount = -r.total_amount AND c.turn = r.turn
WHERE r.total_amount < 0
