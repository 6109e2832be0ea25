SELECT source_period, trip_id AS datetime_id, record_times.* EXCLUDE (source_period, source_pos)
FROM unique_trips
JOIN record_times USING (source_period, source_pos)
