WITH counts AS (
    SELECT
        source_period, column_name, key_value,
        count(*) AS trip_count,
        count(*) / sum(count(*)) OVER (PARTITION BY source_period, column_name) AS month_share
    FROM unique_trips
    UNPIVOT INCLUDE NULLS (
        key_value FOR column_name IN (RatecodeID, payment_type, PULocationID, DOLocationID)
    )
    GROUP BY source_period, column_name, key_value
)
SELECT *
FROM counts
WHERE key_value IS NULL OR CASE column_name
    WHEN 'RatecodeID' THEN key_value NOT IN (SELECT RatecodeID FROM rate_names)
    WHEN 'payment_type' THEN key_value NOT IN (SELECT payment_type FROM payment_names)
    ELSE key_value NOT IN (SELECT LocationID FROM zones)
END
