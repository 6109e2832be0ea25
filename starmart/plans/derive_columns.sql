SELECT * FROM record_times
