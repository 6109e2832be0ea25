SELECT source_period, table_name, member_id FROM members
