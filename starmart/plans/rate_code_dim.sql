SELECT source_period, member_id AS rate_code_id, rate_code_name, sort_position
FROM members
LEFT JOIN rate_names ON RatecodeID = member_id
WHERE table_name = 'rate_code_dim'
