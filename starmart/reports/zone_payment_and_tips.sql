SELECT
    PULocationID,
    count(*) FILTER (payment_type = 1) AS card_trips,
    count(*) FILTER (payment_type = 2) AS cash_trips,
    count(*) FILTER (payment_type = 3) AS no_charge_trips,
    count(*) FILTER (payment_type = 4) AS dispute_trips,
    count(*) FILTER (payment_type = 6) AS voided_trips,
    count(*) FILTER (payment_type IN (0, 5)) AS unknown_trips,
    count(*) FILTER (payment_type_name IS NULL) AS unlabelled_trips,
    count(*) FILTER (could_tip AND tip_amount_cents > 0) AS tipped_trips,
    sum(tip_amount_cents) FILTER (could_tip) / sum(fare_amount_cents) FILTER (could_tip) AS tip_rate
FROM (SELECT *, payment_type = 1 AND fare_amount_cents > 0 AS could_tip FROM rich_trips)
GROUP BY PULocationID
