WITH grouped AS (
    SELECT * EXCLUDE (source_pos), min(source_pos) AS first_pos, list(source_pos) AS positions
    FROM records
    GROUP BY ALL
),
spread AS (
    SELECT source_period, first_pos, unnest(positions) AS source_pos FROM grouped
)
SELECT s.source_period, s.source_pos, trip_id, s.source_pos = first_pos AS kept, copies
FROM spread AS s
JOIN unique_trips AS t ON t.source_period = s.source_period AND t.source_pos = first_pos
