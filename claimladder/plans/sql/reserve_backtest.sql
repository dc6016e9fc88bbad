-- uses: link_pairs
WITH steps AS (
    SELECT valuation_year, dev_year_from AS dev_year, avg(link_ratio) AS ldf
    FROM (SELECT DISTINCT valuation_year FROM incurred_triangle)
    JOIN link_pairs ON accident_year + dev_year_to - 1 <= valuation_year
    GROUP BY ALL
), factors AS (
    SELECT *, product(ldf) OVER (PARTITION BY valuation_year ORDER BY dev_year DESC) AS factor FROM steps
)
SELECT t.accident_year, t.valuation_year, t.dev_year, t.incurred_amount,
       t.incurred_amount * coalesce(ldf, 1) AS predicted_next, t.incurred_amount * coalesce(factor, 1) AS ultimate_loss,
       later.incurred_amount AS actual_next, actual_next / nullif(predicted_next, 0) AS actual_to_expected
FROM incurred_triangle t
LEFT JOIN factors USING (valuation_year, dev_year)
LEFT JOIN incurred_triangle later ON later.accident_year = t.accident_year
      AND later.valuation_year = t.valuation_year + 1
