-- uses: dated_claims
WITH cells AS (
    SELECT accident_year, valuation_year::INT AS valuation_year, (valuation_year - accident_year + 1)::INT AS dev_year,
           count(*) FILTER (year(reported_date) <= valuation_year) AS n_reported
    FROM (
        SELECT *, unnest(generate_series(accident_year, 2025)) AS valuation_year
        FROM dated_claims
        WHERE reported_date BETWEEN accident_date AND DATE '2025-12-31'
    )
    GROUP BY ALL
), steps AS (
    SELECT a.dev_year, sum(b.n_reported) / sum(a.n_reported) AS ldf
    FROM cells a
    JOIN cells b USING (accident_year)
    WHERE b.dev_year - a.dev_year = 1 AND least(a.n_reported, b.n_reported) > 0
    GROUP BY ALL
)
SELECT cells.*, coalesce(factor, 1) AS cumulative_ldf, n_reported * cumulative_ldf AS ultimate_claims
FROM cells
LEFT JOIN (SELECT *, product(ldf) OVER (ORDER BY dev_year DESC) AS factor FROM steps) USING (dev_year)
