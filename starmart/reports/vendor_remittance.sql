WITH charges AS (
    SELECT *, if(abs(amount) <= 1e9, round(amount * 100), 0)::BIGINT AS cents
    FROM unique_trips
    UNPIVOT INCLUDE NULLS (
        amount FOR charge_name
        IN (mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, Airport_fee)
    )
)
SELECT
    source_period, VendorID, charge_name,
    count(*) FILTER (cents > 0) AS charged_trips,
    count(*) FILTER (amount IS NULL) AS missing_trips,
    coalesce(sum(cents) FILTER (cents > 0), 0)::BIGINT AS collected_cents,
    coalesce(-sum(cents) FILTER (cents < 0), 0)::BIGINT AS refunded_cents,
    sum(cents)::BIGINT AS net_cents
FROM charges
GROUP BY ALL
