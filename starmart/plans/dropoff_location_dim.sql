SELECT
    source_period,
    member_id AS dropoff_location_id,
    Borough AS dropoff_location_borough,
    Zone AS dropoff_location_zone,
    sort_position
FROM members
LEFT JOIN named_zones ON LocationID = member_id
WHERE table_name = 'dropoff_location_dim'
