SELECT * EXCLUDE (copies, trip_id) FROM unique_trips
