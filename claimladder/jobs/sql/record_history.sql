WITH delivered AS (
    SELECT 'raw_claims' AS source_name, claim_id AS record_key, *
    FROM (FROM raw_claims UNION ALL BY NAME FROM claim_feed)
    UNION ALL BY NAME
    SELECT 'raw_payments' AS source_name, payment_id AS record_key, *
    FROM (FROM raw_payments UNION ALL BY NAME FROM payment_feed)
    UNION ALL BY NAME
    SELECT 'raw_reserve_snapshot' AS source_name, valuation_date || ' ' || claim_id AS record_key, *
    FROM (FROM raw_reserve_snapshot UNION ALL BY NAME FROM reserve_feed)
), counted AS (
    SELECT *, (claim_id, policy_number, accident_date, reported_date, loss_type, claimant_age, payment_date,
               payment_amount, case_reserve_amount, expense_reserve_amount) AS record
    FROM delivered
    WHERE record_key IS NOT NULL OR batch_month IS NULL
    QUALIFY rank() OVER (PARTITION BY source_name, record_key, batch_month ORDER BY delivery_id DESC) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, record_key, batch_month) AS n_versions FROM counted
), started AS (
    SELECT * FROM sized
    WINDOW history AS (PARTITION BY source_name, record_key ORDER BY batch_month NULLS FIRST)
    QUALIFY batch_month IS NULL OR lag(n_versions) OVER history IS DISTINCT FROM 1
        OR lag(record) OVER history IS DISTINCT FROM record
)
SELECT source_name, batch_month AS valid_from,
       min(batch_month) OVER (PARTITION BY source_name, record_key ORDER BY batch_month NULLS FIRST
                              RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS valid_to,
       claim_id, policy_number, accident_date, reported_date, loss_type, claimant_age, payment_id, payment_date,
       payment_amount, valuation_date, case_reserve_amount, expense_reserve_amount
FROM started
