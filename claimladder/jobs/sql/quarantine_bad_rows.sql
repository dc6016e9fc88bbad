-- uses: screened_exposure, screened_payments, screened_reserves, screened_transactions
WITH judged (source_name, row_key, reason) AS (
    SELECT 'raw_policy', policy_number, reason FROM screened_policies
    UNION ALL SELECT 'raw_exposure', policy_number, reason FROM screened_exposure
    UNION ALL SELECT 'raw_claims', claim_id, reason FROM screened_claims
    UNION ALL SELECT 'raw_payments', payment_id, reason FROM screened_payments
    UNION ALL SELECT 'raw_reserve_snapshot', claim_id, reason FROM screened_reserves
    UNION ALL SELECT 'raw_transactions', transaction_id, reason FROM screened_transactions
)
SELECT *, count(*) AS n_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL
