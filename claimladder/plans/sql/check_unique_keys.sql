WITH keyed (key_name, key_id, key_date, record) AS (
    SELECT 'payment', payment_id, NULL::DATE, to_json(t) FROM raw_payments t
    UNION ALL SELECT 'transaction', transaction_id, NULL, to_json(t) FROM raw_transactions t
    UNION ALL SELECT 'policy_month', policy_number, date_month, to_json(t) FROM raw_exposure t
    UNION ALL SELECT 'claim_date', claim_id, valuation_date, to_json(t) FROM raw_reserve_snapshot t
    UNION ALL
    SELECT 'claim_month', claim_id, date_trunc('month', valuation_date)::DATE, to_json(t) FROM raw_reserve_snapshot t
)
SELECT key_name, key_id, key_date, count(*) AS n_rows,
       count(DISTINCT regexp_replace(record, ':-0\.0([,}])', ':0.0\1', 'g')) AS n_versions
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
