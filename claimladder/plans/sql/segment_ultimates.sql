-- uses: segment_triangles
WITH cells AS (
    SELECT *, to_json([region, loss_type])::VARCHAR AS segment
    FROM segment_triangles WHERE segment_level = 'region_loss_type'
), steps AS (
    SELECT segment, a.dev_year, sum(b.incurred_amount) / sum(a.incurred_amount) AS ldf
    FROM cells a
    JOIN cells b USING (segment, accident_year)
    WHERE b.dev_year - a.dev_year = 1 AND least(a.incurred_amount, b.incurred_amount) > 0
    GROUP BY ALL
), factors AS (
    SELECT *, product(ldf) OVER (PARTITION BY segment ORDER BY dev_year DESC) AS factor FROM steps
)
SELECT region, loss_type, accident_year, dev_year, incurred_amount AS latest_incurred,
       coalesce(factor, 1) AS cumulative_ldf, round(latest_incurred * cumulative_ldf, 2) AS ultimate_loss,
       round(ultimate_loss - latest_incurred, 2) AS ibnr
FROM cells
LEFT JOIN factors USING (segment, dev_year)
WHERE valuation_year = (SELECT max(valuation_year) FROM cells)
