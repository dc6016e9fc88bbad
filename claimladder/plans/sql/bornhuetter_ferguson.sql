-- uses: developed_diagonal, premium_by_year
SELECT accident_year, earned_premium, incurred_amount AS latest_incurred, factor AS cumulative_ldf,
       sum(incurred_amount) OVER () / sum(earned_premium / factor) OVER () AS expected_loss_ratio,
       incurred_amount + earned_premium * expected_loss_ratio * (1 - 1 / factor) AS ultimate_loss
FROM developed_diagonal
JOIN premium_by_year USING (accident_year)
WHERE earned_premium > 0
