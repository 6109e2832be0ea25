SELECT source_period, source_pos, rate_code_name, payment_type_name
FROM trips
LEFT JOIN rate_names USING (RatecodeID)
LEFT JOIN payment_names USING (payment_type)
