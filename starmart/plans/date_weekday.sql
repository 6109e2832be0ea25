SELECT source_period, source_pos, pickup_weekday, dropoff_weekday FROM record_times
