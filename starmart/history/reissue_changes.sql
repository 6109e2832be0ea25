WITH compared AS (
    SELECT *
    FROM issue_trips
    WHERE source_period IN (SELECT source_period FROM reissued_trips)
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY source_period, is_reissue)
),
paired AS (
    SELECT
        * EXCLUDE (is_reissue, issue_no, source_pos, copies, trip_id),
        min(trip_id) FILTER (NOT is_reissue) AS old_trip_id,
        min(trip_id) FILTER (is_reissue) AS new_trip_id
    FROM compared
    GROUP BY ALL
)
SELECT
    source_period, old_trip_id, new_trip_id,
    CASE
        WHEN new_trip_id IS NULL THEN 'removed'
        WHEN old_trip_id IS NULL THEN 'added'
        WHEN old_trip_id = new_trip_id THEN 'same'
        ELSE 'renumbered'
    END AS change_kind,
    total_amount
FROM paired
