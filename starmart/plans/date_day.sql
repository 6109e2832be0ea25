SELECT source_period, source_pos, pickup_day, dropoff_day FROM record_times
