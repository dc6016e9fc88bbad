-- uses: closing_claim_values, developed_diagonal
WITH holders AS (
    SELECT policy_holder_id, count(*) AS n_policies FROM raw_policy WHERE policy_holder_id IS NOT NULL GROUP BY ALL
), premiums AS (
    SELECT policy_holder_id, fsum(earned_premium) AS premium
    FROM raw_exposure
    JOIN raw_policy USING (policy_number)
    GROUP BY ALL
), losses AS (
    SELECT policy_holder_id, count(*) AS claims, sum(incurred) AS total, fsum(incurred::DOUBLE * factor) AS projected
    FROM closing_claim_values
    JOIN raw_policy USING (policy_number)
    JOIN developed_diagonal USING (accident_year)
    GROUP BY ALL
)
SELECT policy_holder_id, n_policies, coalesce(premium, 0) AS earned_premium, coalesce(claims, 0) AS n_claims,
       coalesce(total, 0)::DOUBLE AS incurred_amount, coalesce(projected, 0) AS ultimate_loss,
       CASE WHEN premium > 0.001 THEN ultimate_loss / premium END AS loss_ratio
FROM holders
LEFT JOIN premiums USING (policy_holder_id)
LEFT JOIN losses USING (policy_holder_id)
