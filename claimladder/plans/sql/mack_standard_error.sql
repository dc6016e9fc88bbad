-- uses: volume_weighted_ldf, latest_diagonal
WITH RECURSIVE observed AS (
    SELECT dev_year_from AS k, any_value(ldf) AS f, sum(incurred_from) AS volume,
           sum(incurred_from * (link_ratio - ldf) ** 2) / nullif(count(*) - 1, 0) AS v
    FROM link_pairs
    JOIN volume_weighted_ldf USING (dev_year_from)
    GROUP BY ALL
), variances (k, v, v_before) AS (
    SELECT 0, NULL::DOUBLE, NULL::DOUBLE
    UNION ALL
    SELECT p.k + 1,
           CASE WHEN o.k IS NULL OR o.v IS NOT NULL THEN o.v
                WHEN p.v > 0 AND p.v_before > 0 THEN least(p.v * p.v / p.v_before, p.v, p.v_before)
                ELSE 0 END,
           p.v
    FROM variances p
    LEFT JOIN observed o ON o.k = p.k + 1
    WHERE p.k < (SELECT max(k) FROM observed)
), remaining AS (
    SELECT accident_year, incurred_amount, f, volume, variances.v,
           incurred_amount * product(f) OVER (PARTITION BY accident_year ORDER BY k) / f AS projected
    FROM latest_diagonal
    LEFT JOIN (observed JOIN variances USING (k)) ON k >= dev_year
    WHERE incurred_amount > 0
), errors AS (
    SELECT accident_year, incurred_amount AS latest_incurred, incurred_amount * coalesce(product(f),
           1) AS ultimate_loss,
           ultimate_loss * sqrt(coalesce(sum(v / f ** 2 * (1 / projected + 1 / volume)), 0)) AS standard_error
    FROM remaining
    GROUP BY accident_year, incurred_amount
)
SELECT *, ultimate_loss - 1.96 * standard_error AS lower_95, ultimate_loss + 1.96 * standard_error AS upper_95
FROM errors
