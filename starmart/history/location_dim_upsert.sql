WITH winners AS (
    SELECT *
    FROM usable_revisions
    QUALIFY rank() OVER (PARTITION BY LocationID ORDER BY effective_at DESC, revision_id DESC) = 1
),
ids AS (
    SELECT LocationID FROM zones
    UNION SELECT LocationID FROM winners
    UNION SELECT unnest([PULocationID, DOLocationID]) FROM trips
)
SELECT
    ids.LocationID,
    if(revision_id IS NULL, z.Borough, w.Borough) AS Borough,
    if(revision_id IS NULL, z.Zone, w.Zone) AS Zone,
    if(revision_id IS NULL, z.service_zone, w.service_zone) AS service_zone,
    revision_id,
    CASE
        WHEN z.LocationID IS NULL THEN if(revision_id IS NULL, 'inferred', 'inserted')
        WHEN revision_id IS NOT NULL AND [w.Borough, w.Zone, w.service_zone]
            IS DISTINCT FROM [z.Borough, z.Zone, z.service_zone] THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM ids
LEFT JOIN named_zones AS z ON z.LocationID = ids.LocationID
LEFT JOIN winners AS w ON w.LocationID = ids.LocationID
WHERE ids.LocationID IS NOT NULL
