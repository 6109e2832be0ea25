WITH RECURSIVE points AS (
    SELECT
        VendorID, PULocationID, DOLocationID, trip_distance,
        epoch_us(tpep_pickup_datetime) AS pickup,
        epoch_us(tpep_dropoff_datetime) AS dropoff,
        min(struct_pack(source_period, source_pos)) AS point,
        list(struct_pack(source_period, source_pos)) AS copies
    FROM records
    GROUP BY ALL
),
links AS (
    SELECT a.point, b.point AS other
    FROM points AS a
    JOIN points AS b USING (VendorID, PULocationID, DOLocationID, trip_distance)
    WHERE abs(a.pickup - b.pickup) <= 30000000 AND abs(a.dropoff - b.dropoff) <= 30000000
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.point, links.other FROM reached JOIN links ON links.point = reached.other
),
labelled AS (
    SELECT unnest(copies, recursive := TRUE), head
    FROM points
    JOIN (SELECT point, min(other) AS head FROM reached GROUP BY point) USING (point)
)
SELECT
    source_period, source_pos,
    head.source_period AS cluster_period,
    head.source_pos AS cluster_pos,
    count(*) OVER (PARTITION BY head) AS cluster_size
FROM labelled
QUALIFY cluster_size > 1
