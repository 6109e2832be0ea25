SELECT
    source_period,
    member_id AS pickup_location_id,
    Borough AS pickup_location_borough,
    Zone AS pickup_location_zone,
    sort_position
FROM members
LEFT JOIN named_zones ON LocationID = member_id
WHERE table_name = 'pickup_location_dim'
