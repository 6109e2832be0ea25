SELECT source_period, source_pos, trips.RatecodeID AS rate_code_id, rate_code_name, TRUE AS matched
FROM trips
LEFT JOIN rate_names USING (RatecodeID)
