SELECT source_period, source_pos, pickup_month, dropoff_month FROM record_times
