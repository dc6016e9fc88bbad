WITH keyed (source_name, batch_month, key_id, key_date) AS (
    SELECT 'raw_claims', batch_month, claim_id, NULL::DATE
    FROM (FROM raw_claims UNION ALL BY NAME FROM claim_feed) WHERE claim_id IS NOT NULL
    UNION ALL
    SELECT 'raw_payments', batch_month, payment_id, NULL
    FROM (FROM raw_payments UNION ALL BY NAME FROM payment_feed) WHERE payment_id IS NOT NULL
    UNION ALL
    SELECT 'raw_reserve_snapshot', batch_month, claim_id, valuation_date
    FROM (FROM raw_reserve_snapshot UNION ALL BY NAME FROM reserve_feed)
), counted AS (
    SELECT *, (sum(n_batch) OVER (PARTITION BY source_name, key_id, key_date ORDER BY batch_month NULLS FIRST))::BIGINT
               AS n_rows
    FROM (SELECT *, count(*) AS n_batch FROM keyed GROUP BY ALL)
)
SELECT source_name, batch_month, key_id, key_date, n_rows - n_batch AS n_earlier, n_rows
FROM counted
WHERE batch_month IS NOT NULL AND n_rows > 1
