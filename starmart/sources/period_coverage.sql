WITH received AS (
    SELECT
        source_period,
        count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (NOT is_current) AS drifted_rows
    FROM (
        SELECT source_period, TRUE AS is_current FROM trips
        UNION ALL
        SELECT source_period, FALSE FROM drifted_trips
    )
    WHERE regexp_full_match(source_period, '[1-9]\d{3}-(0[1-9]|1[0-2])')
    GROUP BY source_period
),
calendar AS (
    SELECT unnest(generate_series(
        (min(source_period) || '-01')::DATE, (max(source_period) || '-01')::DATE, INTERVAL 1 MONTH
    )) AS first_day
    FROM received
)
SELECT
    strftime(first_day, '%Y-%m') AS source_period,
    strftime(first_day - INTERVAL 1 MONTH, '%Y-%m') AS previous_period,
    strftime(first_day, 'yellow_tripdata_%Y-%m.parquet') AS file_name,
    coalesce(current_rows, 0) AS current_rows,
    coalesce(drifted_rows, 0) AS drifted_rows,
    max(received.source_period) OVER (ORDER BY first_day) AS served_period
FROM calendar
LEFT JOIN received ON received.source_period = strftime(first_day, '%Y-%m')
