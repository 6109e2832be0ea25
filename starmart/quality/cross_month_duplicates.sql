WITH grouped AS (
    SELECT
        * EXCLUDE (source_period, source_pos, copies, trip_id),
        min(source_period) AS first_period,
        arg_min(source_pos, source_period) AS first_pos,
        list(struct_pack(source_period, source_pos, copies)) AS appearances
    FROM unique_trips
    GROUP BY ALL
)
SELECT *
FROM (SELECT unnest(appearances, recursive := TRUE), first_period, first_pos FROM grouped)
WHERE source_period <> first_period
