SELECT source_period, source_pos, trip_id FROM unique_trips
