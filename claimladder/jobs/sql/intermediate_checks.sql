-- uses: claim_base, enrich_payments, enrich_reserves, exposure_summary, development_axes
WITH counts (relation, check_name, severity, column_name, n_failures) AS (
    SELECT 'claim_base', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['claim_id', 'policy_number', 'accident_date', 'reported_date']))
                 FROM claim_base) ON COLUMNS(*))
    UNION ALL
    SELECT 'claim_base', 'unique', 'error', 'claim_id', count(*)
    FROM (SELECT 1 FROM claim_base GROUP BY claim_id HAVING count(claim_id) > 1)
    UNION ALL
    SELECT 'claim_base', 'accepted_values', 'error', 'loss_type', count(DISTINCT loss_type)
    FROM claim_base WHERE loss_type NOT IN ('collision', 'bodily', 'glass', 'theft')
    UNION ALL
    SELECT 'claim_base', 'accepted_values', 'error', 'region', count(DISTINCT region)
    FROM claim_base WHERE region NOT IN ('North', 'South', 'East', 'West')
    UNION ALL
    SELECT 'claim_base', 'date_order', 'error', 'reported_date', count(*)
    FROM claim_base WHERE reported_date < accident_date
    UNION ALL
    SELECT 'enrich_payments', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['payment_id', 'claim_id', 'payment_date', 'payment_amount']))
                 FROM enrich_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'enrich_payments', 'unique', 'error', 'payment_id', count(*)
    FROM (SELECT 1 FROM enrich_payments GROUP BY payment_id HAVING count(payment_id) > 1)
    UNION ALL
    SELECT 'enrich_payments', 'relationship', 'error', 'claim_id', count(claim_id)
    FROM enrich_payments ANTI JOIN claim_base USING (claim_id)
    UNION ALL
    SELECT 'enrich_payments', 'non_negative', 'warn', 'payment_amount', count(*)
    FROM enrich_payments t WHERE t.payment_amount < 0
    UNION ALL
    SELECT 'enrich_payments', 'non_negative', 'warn', 'payment_amount_inflated', count(*)
    FROM enrich_payments t WHERE t.payment_amount_inflated < 0
    UNION ALL
    SELECT 'exposure_summary', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['accident_year', 'region']))
                 FROM exposure_summary) ON COLUMNS(*))
    UNION ALL
    SELECT 'exposure_summary', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM exposure_summary GROUP BY accident_year, region HAVING count(*) > 1)
    UNION ALL
    SELECT 'exposure_summary', 'accepted_values', 'error', 'region', count(DISTINCT region)
    FROM exposure_summary WHERE region NOT IN ('North', 'South', 'East', 'West')
    UNION ALL
    SELECT 'exposure_summary', 'non_negative', 'error', 'earned_exposure', count(*)
    FROM exposure_summary t WHERE t.earned_exposure < 0
    UNION ALL
    SELECT 'exposure_summary', 'non_negative', 'error', 'earned_premium', count(*)
    FROM exposure_summary t WHERE t.earned_premium < 0
    UNION ALL
    SELECT 'enrich_reserves', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['claim_id', 'valuation_month']))
                 FROM enrich_reserves) ON COLUMNS(*))
    UNION ALL
    SELECT 'enrich_reserves', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM enrich_reserves GROUP BY claim_id, valuation_month HAVING count(*) > 1)
    UNION ALL
    SELECT 'enrich_reserves', 'relationship', 'error', 'claim_id', count(claim_id)
    FROM enrich_reserves ANTI JOIN claim_base USING (claim_id)
    UNION ALL
    SELECT 'enrich_reserves', 'non_negative', 'error', 'case_reserve_amount', count(*)
    FROM enrich_reserves t WHERE t.case_reserve_amount < 0
    UNION ALL
    SELECT 'enrich_reserves', 'non_negative', 'error', 'expense_reserve_amount', count(*)
    FROM enrich_reserves t WHERE t.expense_reserve_amount < 0
    UNION ALL
    SELECT 'cumulative_paid', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['claim_id', 'valuation_month']))
                 FROM cumulative_paid) ON COLUMNS(*))
    UNION ALL
    SELECT 'cumulative_paid', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM cumulative_paid GROUP BY claim_id, valuation_month HAVING count(*) > 1)
    UNION ALL
    SELECT 'cumulative_paid', 'relationship', 'error', 'claim_id', count(claim_id)
    FROM cumulative_paid ANTI JOIN claim_base USING (claim_id)
    UNION ALL
    SELECT 'cumulative_paid', 'non_negative', 'warn', 'paid_in_month', count(*)
    FROM cumulative_paid t WHERE t.paid_in_month < 0
    UNION ALL
    SELECT 'cumulative_paid', 'non_negative', 'warn', 'paid_to_date', count(*)
    FROM cumulative_paid t WHERE t.paid_to_date < 0
    UNION ALL
    SELECT 'development_axes', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['claim_id', 'valuation_month']))
                 FROM development_axes) ON COLUMNS(*))
    UNION ALL
    SELECT 'development_axes', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM development_axes GROUP BY claim_id, valuation_month HAVING count(*) > 1)
    UNION ALL
    SELECT 'development_axes', 'relationship', 'error', 'claim_id', count(claim_id)
    FROM development_axes ANTI JOIN claim_base USING (claim_id)
    UNION ALL
    SELECT 'development_axes', 'non_negative', 'error', 'development_month', count(*)
    FROM development_axes t WHERE t.development_month < 0
    UNION ALL
    SELECT 'development_axes', 'non_negative', 'error', 'development_quarter', count(*)
    FROM development_axes t WHERE t.development_quarter < 0
)
SELECT relation, check_name, column_name, severity, n_failures, if(n_failures = 0, 'pass', severity) AS status
FROM counts
