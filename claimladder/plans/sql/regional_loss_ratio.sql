-- uses: exposure_summary, closing_claim_values, developed_diagonal
WITH losses AS (SELECT accident_year, region, sum(incurred)::DOUBLE AS latest_incurred
    FROM closing_claim_values GROUP BY ALL)
SELECT e.accident_year, e.region, earned_premium, latest_incurred, round(latest_incurred * factor, 2) AS ultimate_loss,
       CASE WHEN earned_premium <> 0 THEN ultimate_loss / earned_premium END AS loss_ratio
FROM exposure_summary e
LEFT JOIN losses l ON l.accident_year = e.accident_year AND l.region IS NOT DISTINCT FROM e.region
LEFT JOIN developed_diagonal d ON d.accident_year = e.accident_year
