SELECT source_period, table_name, member_id, sort_position FROM members
