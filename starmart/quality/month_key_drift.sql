WITH shares AS (
    SELECT
        source_period AS period, column_name, key_value,
        count(*) / sum(count(*)) OVER (PARTITION BY source_period, column_name) AS share
    FROM unique_trips
    UNPIVOT INCLUDE NULLS (
        key_value FOR column_name
        IN (VendorID, RatecodeID, payment_type, PULocationID, DOLocationID)
    )
    GROUP BY source_period, column_name, key_value
),
months AS (
    SELECT source_period, lag(source_period) OVER (ORDER BY source_period) AS previous_period
    FROM (SELECT DISTINCT source_period FROM trips)
    QUALIFY previous_period IS NOT NULL
),
compared AS (
    SELECT
        source_period, column_name, previous_period, key_value,
        max(share) FILTER (period = source_period) AS new_share,
        max(share) FILTER (period = previous_period) AS old_share
    FROM months
    JOIN shares ON period IN (source_period, previous_period)
    GROUP BY ALL
)
SELECT
    source_period, column_name, previous_period,
    sum(abs(coalesce(new_share, 0) - coalesce(old_share, 0))) / 2 AS share_shift,
    count(*) FILTER (old_share IS NULL) AS new_values,
    count(*) FILTER (new_share IS NULL) AS lost_values
FROM compared
GROUP BY ALL
