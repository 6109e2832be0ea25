SELECT location_id, Borough AS borough, Zone AS zone
FROM (SELECT PULocationID AS location_id FROM trips UNION SELECT DOLocationID FROM trips)
LEFT JOIN named_zones ON LocationID = location_id
