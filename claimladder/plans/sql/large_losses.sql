-- uses: closing_claim_values
SELECT accident_year, row_number() OVER (PARTITION BY accident_year ORDER BY incurred DESC, claim_id)::INT AS loss_rank,
       claim_id, policy_number, loss_type, incurred::DOUBLE AS incurred_amount,
       incurred::DOUBLE / (sum(incurred) OVER (PARTITION BY accident_year))::DOUBLE AS share_of_year
FROM closing_claim_values
WHERE incurred > 0
QUALIFY loss_rank <= 10
