-- Views that the DuckDB statement of any query may use.
WITH all_issues AS (
    SELECT 1 AS issue_no, FALSE AS is_reissue, * FROM trips
    UNION ALL BY NAME
    SELECT TRUE AS is_reissue, * FROM reissued_trips
),

issue_records AS (
    SELECT
        is_reissue, issue_no, source_period, source_pos, VendorID,
        tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
        if(isnan(Airport_fee), NULL, Airport_fee) AS Airport_fee
    FROM all_issues
),

issue_trips AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY is_reissue, issue_no, source_period ORDER BY source_pos
        ) - 1 AS trip_id
    FROM (
        SELECT * EXCLUDE (source_pos), min(source_pos) AS source_pos, count(*) AS copies
        FROM issue_records
        GROUP BY ALL
    )
),

issue_facts AS (
    SELECT
        is_reissue, source_period, issue_no, trip_id, VendorID,
        trip_id AS datetime_id,
        RatecodeID AS rate_code_id,
        store_and_fwd_flag,
        PULocationID AS pickup_location_id,
        DOLocationID AS dropoff_location_id,
        payment_type AS payment_type_id,
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
    FROM issue_trips
),

-- Each month's trips before any reissue (is_latest false), and after all of them (true).
trips_before_and_after AS (
    SELECT FALSE AS is_latest, * FROM issue_trips WHERE NOT is_reissue
    UNION ALL
    SELECT TRUE, * FROM issue_trips
    QUALIFY rank() OVER (PARTITION BY source_period ORDER BY is_reissue DESC, issue_no DESC) = 1
),

-- The key of every row of the six tables that those trips give.
keys_before_and_after AS (
    SELECT DISTINCT
        is_latest, is_reissue, source_period, table_name, row_key,
        if(table_name = 'datetime_dim', tpep_pickup_datetime, NULL) AS tpep_pickup_datetime,
        if(table_name = 'fact_table', total_amount, NULL) AS total_amount
    FROM (SELECT *, trip_id AS datetime_id FROM trips_before_and_after)
    UNPIVOT INCLUDE NULLS (
        row_key FOR table_name IN (
            datetime_id AS datetime_dim,
            RatecodeID AS rate_code_dim,
            PULocationID AS pickup_location_dim,
            DOLocationID AS dropoff_location_dim,
            payment_type AS payment_type_dim,
            trip_id AS fact_table
        )
    )
),

records AS (SELECT * EXCLUDE (is_reissue, issue_no) FROM issue_records WHERE NOT is_reissue),

unique_trips AS (SELECT * EXCLUDE (is_reissue, issue_no) FROM issue_trips WHERE NOT is_reissue),

facts AS (SELECT * EXCLUDE (is_reissue, issue_no) FROM issue_facts WHERE NOT is_reissue),

named_zones AS (
    SELECT
        LocationID,
        nullif(nullif(nullif(COLUMNS('^(Borough|Zone|service_zone)$'), 'NA'), 'N/A'), '') AS "\1"
    FROM zones
),

usable_revisions AS (
    SELECT DISTINCT
        revision_id, LocationID, effective_at,
        nullif(nullif(nullif(COLUMNS('^(Borough|Zone|service_zone)$'), 'NA'), 'N/A'), '') AS "\1"
    FROM zone_revisions
    WHERE LocationID IS NOT NULL AND effective_at IS NOT NULL
),

-- Labels of the tariff codes.
rate_names (RatecodeID, rate_code_name) AS (
    VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
           (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Unknown')
),

-- Labels of the payment codes.
payment_names (payment_type, payment_type_name) AS (
    VALUES (0, 'Unknown'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
           (5, 'Unknown'), (6, 'Voided trip')
),

-- Trips with their labels, their whole seconds, and each amount again as <name>_cents.
rich_trips AS (
    SELECT
        t.*,
        rate_code_name,
        payment_type_name,
        pu.Borough AS pickup_borough,
        pu.Zone AS pickup_zone,
        dr.Borough AS dropoff_borough,
        dr.Zone AS dropoff_zone,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds,
        CASE
            WHEN abs(COLUMNS('^(.*_amount|.*_surcharge|extra|mta_tax|Airport_fee)$')) <= 1e9
            THEN round(COLUMNS('^(.*_amount|.*_surcharge|extra|mta_tax|Airport_fee)$') * 100)
            ELSE 0
        END::BIGINT AS "\1_cents"
    FROM unique_trips AS t
    LEFT JOIN rate_names USING (RatecodeID)
    LEFT JOIN payment_names USING (payment_type)
    LEFT JOIN named_zones AS pu ON pu.LocationID = t.PULocationID
    LEFT JOIN named_zones AS dr ON dr.LocationID = t.DOLocationID
),

record_times AS (
    SELECT
        source_period, source_pos,
        tpep_pickup_datetime,
        hour(tpep_pickup_datetime)::INT AS pickup_hour,
        day(tpep_pickup_datetime)::INT AS pickup_day,
        month(tpep_pickup_datetime)::INT AS pickup_month,
        year(tpep_pickup_datetime)::INT AS pickup_year,
        (isodow(tpep_pickup_datetime) - 1)::INT AS pickup_weekday,
        tpep_dropoff_datetime,
        hour(tpep_dropoff_datetime)::INT AS dropoff_hour,
        day(tpep_dropoff_datetime)::INT AS dropoff_day,
        month(tpep_dropoff_datetime)::INT AS dropoff_month,
        year(tpep_dropoff_datetime)::INT AS dropoff_year,
        (isodow(tpep_dropoff_datetime) - 1)::INT AS dropoff_weekday
    FROM trips
),

members AS (
    SELECT
        source_period, table_name, member_id, count(*) AS record_count,
        row_number() OVER (
            PARTITION BY source_period, table_name ORDER BY member_id NULLS LAST
        ) - 1 AS sort_position
    FROM trips
    UNPIVOT INCLUDE NULLS (
        member_id FOR table_name IN (
            RatecodeID AS rate_code_dim,
            PULocationID AS pickup_location_dim,
            DOLocationID AS dropoff_location_dim,
            payment_type AS payment_type_dim
        )
    )
    GROUP BY source_period, table_name, member_id
),

star_tables (table_name, publish_order, column_count) AS (
    VALUES ('datetime_dim', 1, 13), ('rate_code_dim', 2, 2), ('pickup_location_dim', 3, 3),
           ('dropoff_location_dim', 4, 3), ('payment_type_dim', 5, 2), ('fact_table', 6, 19)
),

star_sizes AS (
    SELECT
        source_period, table_name,
        count(*) AS row_count,
        count(*) - count(member_id) AS null_keys,
        min(member_id) AS min_key,
        max(member_id) AS max_key
    FROM (
        SELECT source_period, table_name, member_id FROM members
        UNION ALL
        SELECT source_period, unnest(['datetime_dim', 'fact_table']), trip_id FROM unique_trips
    )
    GROUP BY ALL
),

-- Older-layout records with each convertible value again as new_<name>.
drifted_values AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                COLUMNS('^(tpep_.*)$'),
                ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *'
            ) AND trim(COLUMNS('^(tpep_.*)$'), ' ') NOT LIKE '0000%'
            THEN try_cast(trim(COLUMNS('^(tpep_.*)$'), ' ') AS TIMESTAMP)
        END AS "new_\1",
        CASE
            WHEN COLUMNS('^(passenger_count|RatecodeID|payment_type)$')
                = floor(COLUMNS('^(passenger_count|RatecodeID|payment_type)$'))
            THEN try_cast(COLUMNS('^(passenger_count|RatecodeID|payment_type)$') AS BIGINT)
        END AS "new_\1"
    FROM drifted_trips
),

conformed_records AS (
    SELECT
        source_period, source_pos, VendorID, store_and_fwd_flag, PULocationID, DOLocationID,
        meter_note,
        COLUMNS('^new_(.*)$') AS "\1",
        CASE
            WHEN NOT isnan(COLUMNS('^(trip_distance|.*_amount|.*_surcharge|extra|mta_tax)$'))
            THEN COLUMNS('^(trip_distance|.*_amount|.*_surcharge|extra|mta_tax)$')
        END AS "\1",
        if(isnan(d.airport_fee), NULL, d.airport_fee) AS Airport_fee,
        nullif(concat_ws(
            ',',
            if(trim(d.tpep_pickup_datetime, ' ') <> '' AND new_tpep_pickup_datetime IS NULL,
               'tpep_pickup_datetime', NULL),
            if(trim(d.tpep_dropoff_datetime, ' ') <> '' AND new_tpep_dropoff_datetime IS NULL,
               'tpep_dropoff_datetime', NULL),
            if(NOT isnan(d.passenger_count) AND new_passenger_count IS NULL,
               'passenger_count', NULL),
            if(NOT isnan(d.RatecodeID) AND new_RatecodeID IS NULL, 'RatecodeID', NULL),
            if(NOT isnan(d.payment_type) AND new_payment_type IS NULL, 'payment_type', NULL)
        ), '') AS bad_columns
    FROM drifted_values AS d
)

