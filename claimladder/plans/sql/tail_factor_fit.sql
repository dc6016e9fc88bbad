-- uses: volume_weighted_ldf, latest_diagonal
WITH line AS (
    SELECT count(*) AS n_steps,
           CASE WHEN count(*) > 1 THEN regr_intercept(ln(ldf - 1), dev_year_from) END AS intercept,
           CASE WHEN count(*) > 1 THEN regr_slope(ln(ldf - 1), dev_year_from) END AS slope
    FROM volume_weighted_ldf
    WHERE ldf > 1
), fit AS (
    SELECT n_steps, intercept, slope,
           product(CASE WHEN slope < 0 THEN 1 + exp(intercept + slope * k) ELSE 1 END) AS tail_factor
    FROM (SELECT *, unnest(range(1, 101)) + (SELECT max(dev_year_from) FROM volume_weighted_ldf) AS k FROM line)
    GROUP BY ALL
)
SELECT accident_year, unnest(curve), incurred_amount AS latest_incurred,
       incurred_amount * curve.tail_factor * coalesce(cumulative_ldf, 1) AS ultimate_loss
FROM (SELECT *, (SELECT fit FROM fit) AS curve FROM latest_diagonal)
LEFT JOIN volume_weighted_ldf ON dev_year_from = dev_year
