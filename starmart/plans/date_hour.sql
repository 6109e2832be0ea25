SELECT source_period, source_pos, pickup_hour, dropoff_hour FROM record_times
