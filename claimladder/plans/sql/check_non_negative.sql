WITH amounts (source_name, column_name, row_key, row_date, amount, severity) AS (
    SELECT 'raw_policy', 'premium_amount', policy_number, inception_date, premium_amount, 'warn' FROM raw_policy
    UNION ALL
    SELECT 'raw_exposure', 'earned_exposure', policy_number, date_month, earned_exposure, 'warn' FROM raw_exposure
    UNION ALL
    SELECT 'raw_payments', 'payment_amount', payment_id, payment_date, payment_amount, 'warn' FROM raw_payments
    UNION ALL
    SELECT 'raw_reserve_snapshot', unnest(['case_reserve_amount', 'expense_reserve_amount']), claim_id, valuation_date,
           unnest([case_reserve_amount, expense_reserve_amount]), 'error'
    FROM raw_reserve_snapshot
)
SELECT * FROM amounts WHERE amount < 0
