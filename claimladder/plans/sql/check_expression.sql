WITH broken (source_name, rule, row_key) AS (
    SELECT 'raw_policy', 'expires_after_inception', policy_number
    FROM raw_policy WHERE expiration_date <= inception_date
    UNION ALL
    SELECT 'raw_policy', 'has_a_premium', policy_number FROM raw_policy WHERE premium_amount = 0
    UNION ALL
    SELECT 'raw_exposure', 'booked_on_the_first', policy_number FROM raw_exposure WHERE day(date_month) > 1
    UNION ALL
    SELECT 'raw_exposure', 'booked_within_the_term', policy_number FROM raw_exposure
    WHERE last_day(date_month) < inception_date OR date_trunc('month', date_month) > expiration_date
    UNION ALL
    SELECT 'raw_claims', 'plausible_age', claim_id FROM raw_claims WHERE claimant_age < 16 OR claimant_age > 100
    UNION ALL
    SELECT 'raw_payments', 'moves_money', payment_id FROM raw_payments WHERE payment_amount = 0
    UNION ALL
    SELECT 'raw_reserve_snapshot', 'no_expenses_without_a_case', claim_id
    FROM raw_reserve_snapshot WHERE case_reserve_amount = 0 AND expense_reserve_amount <> 0
)
SELECT *, count(*) AS n_rows FROM broken GROUP BY ALL
