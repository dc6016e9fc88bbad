-- uses: paid_triangle, loss_ratio_by_year, exposure_alignment
WITH counts (relation, check_name, severity, column_name, n_failures) AS (
    SELECT 'paid_triangle', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM paid_triangle GROUP BY accident_year, dev_month HAVING count(*) > 1)
    UNION ALL
    SELECT 'paid_triangle', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['accident_year']))
                 FROM paid_triangle) ON COLUMNS(*))
    UNION ALL
    SELECT 'paid_triangle', 'non_negative', 'error', 'dev_month', count(*)
    FROM paid_triangle t WHERE t.dev_month < 0
    UNION ALL
    SELECT 'paid_triangle', 'non_negative', 'warn', 'paid_to_date', count(*)
    FROM paid_triangle t WHERE t.paid_to_date < 0
    UNION ALL
    SELECT 'incurred_triangle', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM incurred_triangle GROUP BY accident_year, dev_year HAVING count(*) > 1)
    UNION ALL
    SELECT 'incurred_triangle', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['accident_year', 'dev_year']))
                 FROM incurred_triangle) ON COLUMNS(*))
    UNION ALL
    SELECT 'incurred_triangle', 'non_negative', 'error', 'incurred_amount', count(*)
    FROM incurred_triangle t WHERE t.incurred_amount < 0
    UNION ALL
    SELECT 'incurred_triangle', 'non_negative', 'error', 'reserve_amount', count(*)
    FROM incurred_triangle t WHERE t.reserve_amount < 0
    UNION ALL
    SELECT 'cumulative_ldf', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM cumulative_ldf GROUP BY dev_year_from, dev_year_to HAVING count(*) > 1)
    UNION ALL
    SELECT 'cumulative_ldf', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['dev_year_from']))
                 FROM cumulative_ldf) ON COLUMNS(*))
    UNION ALL
    SELECT 'cumulative_ldf', 'non_negative', 'error', 'ldf', count(*)
    FROM cumulative_ldf t WHERE t.ldf < 0
    UNION ALL
    SELECT 'cumulative_ldf', 'non_negative', 'error', 'cumulative_ldf', count(*)
    FROM cumulative_ldf t WHERE t.cumulative_ldf < 0
    UNION ALL
    SELECT 'ultimate_loss', 'unique', 'error', 'accident_year', count(*)
    FROM (SELECT 1 FROM ultimate_loss GROUP BY accident_year HAVING count(accident_year) > 1)
    UNION ALL
    SELECT 'ultimate_loss', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['accident_year']))
                 FROM ultimate_loss) ON COLUMNS(*))
    UNION ALL
    SELECT 'ultimate_loss', 'non_negative', 'error', 'ultimate_loss', count(*)
    FROM ultimate_loss t WHERE t.ultimate_loss < 0
    UNION ALL
    SELECT 'loss_ratio_by_year', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM loss_ratio_by_year GROUP BY accident_year, valuation_year HAVING count(*) > 1)
    UNION ALL
    SELECT 'loss_ratio_by_year', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['accident_year', 'valuation_year']))
                 FROM loss_ratio_by_year) ON COLUMNS(*))
    UNION ALL
    SELECT 'loss_ratio_by_year', 'non_negative', 'error', 'loss_ratio', count(*)
    FROM loss_ratio_by_year t WHERE t.loss_ratio < 0
    UNION ALL
    SELECT 'exposure_alignment', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM exposure_alignment GROUP BY accident_year, region HAVING count(*) > 1)
    UNION ALL
    SELECT 'exposure_alignment', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['accident_year', 'region']))
                 FROM exposure_alignment) ON COLUMNS(*))
    UNION ALL
    SELECT 'exposure_alignment', 'non_negative', 'error', 'loss_ratio', count(*)
    FROM exposure_alignment t WHERE t.loss_ratio < 0
)
SELECT relation, check_name, column_name, severity, n_failures, if(n_failures = 0, 'pass', severity) AS status
FROM counts
