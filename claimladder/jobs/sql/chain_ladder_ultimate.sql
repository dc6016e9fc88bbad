-- uses: developed_diagonal
SELECT accident_year, valuation_year, dev_year, incurred_amount AS latest_incurred, round(factor, 4) AS cumulative_ldf,
       round(incurred_amount * factor, 2) AS ultimate_loss
FROM developed_diagonal
