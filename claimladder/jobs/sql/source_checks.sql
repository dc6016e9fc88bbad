WITH counts (relation, check_name, severity, column_name, n_failures) AS (
    SELECT 'raw_policy', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['policy_number']))
                 FROM raw_policy) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_exposure', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['policy_number', 'date_month']))
                 FROM raw_exposure) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_claims', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['claim_id', 'policy_number']))
                 FROM raw_claims) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_payments', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['payment_id', 'claim_id']))
                 FROM raw_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_reserve_snapshot', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['claim_id', 'valuation_date']))
                 FROM raw_reserve_snapshot) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_transactions', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['transaction_id', 'claim_id']))
                 FROM raw_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_calendar', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['date_month']))
                 FROM raw_calendar) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_policy', 'unique', 'error', 'policy_number', count(*)
    FROM (SELECT 1 FROM raw_policy GROUP BY policy_number HAVING count(policy_number) > 1)
    UNION ALL
    SELECT 'raw_claims', 'unique', 'error', 'claim_id', count(*)
    FROM (SELECT 1 FROM raw_claims GROUP BY claim_id HAVING count(claim_id) > 1)
    UNION ALL
    SELECT 'raw_payments', 'unique', 'error', 'payment_id', count(*)
    FROM (SELECT 1 FROM raw_payments GROUP BY payment_id HAVING count(payment_id) > 1)
    UNION ALL
    SELECT 'raw_transactions', 'unique', 'error', 'transaction_id', count(*)
    FROM (SELECT 1 FROM raw_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL
    SELECT 'raw_calendar', 'unique', 'error', 'date_month', count(*)
    FROM (SELECT 1 FROM raw_calendar GROUP BY date_month HAVING count(date_month) > 1)
    UNION ALL
    SELECT 'raw_claims', 'relationship', 'error', 'policy_number', count(policy_number)
    FROM raw_claims ANTI JOIN raw_policy USING (policy_number)
    UNION ALL
    SELECT 'raw_payments', 'relationship', 'error', 'claim_id', count(claim_id)
    FROM raw_payments ANTI JOIN raw_claims USING (claim_id)
)
SELECT relation, check_name, column_name, severity, n_failures, if(n_failures = 0, 'pass', severity) AS status
FROM counts
