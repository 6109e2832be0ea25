SELECT
    source_period, source_pos, PULocationID, revision_id,
    if(revision_id IS NULL, z.Borough, r.Borough) AS Borough,
    if(revision_id IS NULL, z.Zone, r.Zone) AS Zone
FROM unique_trips
LEFT JOIN named_zones AS z ON z.LocationID = PULocationID
LEFT JOIN usable_revisions AS r
    ON r.LocationID = PULocationID AND effective_at <= tpep_pickup_datetime
QUALIFY row_number() OVER (
    PARTITION BY source_period, source_pos ORDER BY effective_at DESC, revision_id DESC
) = 1
