-- uses: stage_policies, stage_exposure, stage_claims, stage_payments, stage_reserves, stage_transactions
-- uses: claim_base, enrich_payments, enrich_reserves, development_axes
-- uses: paid_triangle, loss_ratio_by_year, exposure_alignment
WITH figures (relation, layer, n_rows, control_total) AS (
    SELECT 'stage_policies', 'staging', count(*), NULL::DOUBLE FROM stage_policies
    UNION ALL SELECT 'stage_exposure', 'staging', count(*), NULL FROM stage_exposure
    UNION ALL SELECT 'stage_claims', 'staging', count(*), NULL FROM stage_claims
    UNION ALL SELECT 'stage_payments', 'staging', count(*), NULL FROM stage_payments
    UNION ALL SELECT 'stage_reserves', 'staging', count(*), NULL FROM stage_reserves
    UNION ALL SELECT 'stage_transactions', 'staging', count(*), NULL FROM stage_transactions
    UNION ALL SELECT 'stage_calendar', 'staging', count(*), NULL FROM stage_calendar
    UNION ALL SELECT 'claim_base', 'intermediate', count(*), NULL FROM claim_base
    UNION ALL SELECT 'enrich_payments', 'intermediate', count(*), NULL FROM enrich_payments
    UNION ALL SELECT 'enrich_reserves', 'intermediate', count(*), NULL FROM enrich_reserves
    UNION ALL SELECT 'exposure_summary', 'intermediate', count(*), NULL FROM exposure_summary
    UNION ALL SELECT 'cumulative_paid', 'intermediate', count(*), NULL FROM cumulative_paid
    UNION ALL SELECT 'development_axes', 'intermediate', count(*), NULL FROM development_axes
    UNION ALL SELECT 'paid_triangle', 'mart', count(*), sum(paid_to_date) FROM paid_triangle
    UNION ALL SELECT 'incurred_triangle', 'mart', count(*), sum(incurred_amount) FROM incurred_triangle
    UNION ALL SELECT 'cumulative_ldf', 'mart', count(*), sum(m.cumulative_ldf) FROM cumulative_ldf m
    UNION ALL SELECT 'ultimate_loss', 'mart', count(*), sum(m.ultimate_loss) FROM ultimate_loss m
    UNION ALL SELECT 'loss_ratio_by_year', 'mart', count(*), sum(loss_ratio) FROM loss_ratio_by_year
    UNION ALL SELECT 'exposure_alignment', 'mart', count(*), sum(earned_premium) FROM exposure_alignment
)
SELECT relation, layer, layer = 'mart' AS is_stored, n_rows, control_total FROM figures
