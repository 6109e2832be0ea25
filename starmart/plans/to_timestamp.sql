SELECT
    source_period, source_pos, tpep_pickup_datetime, tpep_dropoff_datetime,
    nullif(array_to_string(regexp_extract_all(bad_columns, 'tpep_\w+'), ','), '') AS bad_columns
FROM conformed_records
