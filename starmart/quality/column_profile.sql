WITH cells AS (
    SELECT
        *,
        if(column_name <> 'store_and_fwd_flag', try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_name LIKE 'tpep%', try_cast(cell AS TIMESTAMP), NULL) AS moment
    FROM (SELECT COLUMNS(* EXCLUDE (source_pos))::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_period))))
)
SELECT
    source_period, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS missing_count,
    count(DISTINCT if(number = 0, '0', cell)) AS distinct_count,
    min(number) AS min_number,
    max(number) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM cells
GROUP BY ALL
