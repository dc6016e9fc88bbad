WITH orphans (source_name, column_name, missing_key) AS (
    SELECT 'raw_claims', 'policy_number', policy_number FROM raw_claims ANTI JOIN raw_policy USING (policy_number)
    UNION ALL
    SELECT 'raw_exposure', 'policy_number', policy_number FROM raw_exposure ANTI JOIN raw_policy USING (policy_number)
    UNION ALL
    SELECT 'raw_payments', 'claim_id', claim_id FROM raw_payments ANTI JOIN raw_claims USING (claim_id)
    UNION ALL
    SELECT 'raw_reserve_snapshot', 'claim_id', claim_id FROM raw_reserve_snapshot ANTI JOIN raw_claims USING (claim_id)
)
SELECT *, count(*) AS n_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
