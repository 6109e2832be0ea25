SELECT
    source_period, source_pos,
    concat_ws(
        ',',
        if(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL, 'missing_time', NULL),
        if(tpep_dropoff_datetime < tpep_pickup_datetime, 'reversed_time', NULL),
        if(strftime(tpep_pickup_datetime, '%Y-%m') <> source_period, 'outside_month', NULL),
        if(total_amount < 0, 'negative_total', NULL),
        if(trip_distance > 0, NULL, 'no_distance'),
        if(pu.LocationID IS NULL OR dr.LocationID IS NULL, 'unlisted_zone', NULL)
    ) AS reasons
FROM unique_trips
LEFT JOIN zones AS pu ON pu.LocationID = PULocationID
LEFT JOIN zones AS dr ON dr.LocationID = DOLocationID
WHERE reasons <> ''
