SELECT source_period, source_pos, pickup_year, dropoff_year FROM record_times
