SELECT
    source_period, VendorID,
    total_amount_cents - fare_amount_cents - extra_cents - mta_tax_cents - tip_amount_cents
        - tolls_amount_cents - improvement_surcharge_cents - congestion_surcharge_cents
        - Airport_fee_cents AS gap_cents,
    count(*) AS trip_count,
    min(source_pos) AS first_pos
FROM rich_trips
WHERE gap_cents <> 0
GROUP BY ALL
