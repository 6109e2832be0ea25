SELECT
    source_period,
    sum(copies)::BIGINT AS raw_rows,
    count(*) AS fact_rows,
    sum(copies - 1)::BIGINT AS dropped_rows,
    sum(copies * total_amount_cents)::BIGINT AS raw_cents,
    sum(total_amount_cents)::BIGINT AS fact_cents,
    sum((copies - 1) * total_amount_cents)::BIGINT AS dropped_cents,
    0::BIGINT AS orphan_facts
FROM rich_trips
GROUP BY source_period
