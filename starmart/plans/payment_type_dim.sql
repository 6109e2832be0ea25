SELECT source_period, member_id AS payment_type_id, payment_type_name, sort_position
FROM members
LEFT JOIN payment_names ON payment_type = member_id
WHERE table_name = 'payment_type_dim'
