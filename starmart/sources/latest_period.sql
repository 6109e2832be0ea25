WITH days AS (
    SELECT day::DATE AS as_of
    FROM generate_series(DATE '2023-05-01', DATE '2024-06-30', INTERVAL 1 DAY) AS series (day)
),
latest_checks AS (
    SELECT as_of, url, url[-15:-9] AS source_period, status_code
    FROM days
    JOIN source_checks ON checked_at::DATE <= as_of
    WHERE regexp_full_match(
        url, 'https://trips\.example/files/yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet'
    )
    QUALIFY checked_at = max(checked_at) OVER (PARTITION BY as_of, url)
),
newest AS (
    SELECT as_of, max(source_period) AS source_period, max(url) AS url
    FROM latest_checks
    WHERE status_code = 200 AND source_period <= strftime(as_of, '%Y-%m')
    GROUP BY as_of
)
SELECT *, date_diff('month', (source_period || '-01')::DATE, as_of)::INT AS months_back
FROM days
LEFT JOIN newest USING (as_of)
