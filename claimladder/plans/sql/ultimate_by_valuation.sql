-- uses: cumulative_ldf
SELECT accident_year, valuation_year, dev_year, incurred_amount AS latest_incurred, round(factor, 4) AS cumulative_ldf,
       round(incurred_amount * factor, 2) AS ultimate_loss
FROM (
    SELECT *, coalesce((SELECT f.cumulative_ldf FROM cumulative_ldf f WHERE dev_year_from = dev_year), 1) AS factor
    FROM incurred_triangle
)
