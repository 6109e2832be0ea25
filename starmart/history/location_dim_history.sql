WITH candidates AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM named_zones
    UNION ALL
    SELECT LocationID, Borough, Zone, service_zone, effective_at
    FROM usable_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY LocationID, effective_at)
),
versions AS (
    SELECT *
    FROM candidates
    QUALIFY [Borough, Zone, service_zone] IS DISTINCT FROM lag([Borough, Zone, service_zone])
        OVER (PARTITION BY LocationID ORDER BY valid_from NULLS FIRST)
)
SELECT
    LocationID,
    (row_number() OVER in_time)::INT AS version_no,
    Borough, Zone, service_zone, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY LocationID ORDER BY valid_from NULLS FIRST)
