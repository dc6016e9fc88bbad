-- uses: claim_month_values
WITH cells AS (
    SELECT date_trunc('quarter', accident_month)::DATE AS accident_quarter,
           date_diff('quarter', accident_month, valuation_month)::INT AS dev_quarter, sum(paid)::DOUBLE AS paid
    FROM claim_month_values
    WHERE month(valuation_month) IN (3, 6, 9, 12) AND valuation_month <= DATE '2025-12-31'
    GROUP BY ALL
), steps AS (
    SELECT a.dev_quarter, sum(b.paid) / sum(a.paid) AS ldf
    FROM cells a
    JOIN cells b USING (accident_quarter)
    WHERE b.dev_quarter - a.dev_quarter = 1 AND least(a.paid, b.paid) > 0
    GROUP BY ALL
)
SELECT accident_quarter, dev_quarter, paid AS latest_paid, coalesce(factor, 1) AS cumulative_ldf,
       paid * cumulative_ldf AS ultimate_loss
FROM cells
LEFT JOIN (SELECT *, product(ldf) OVER (ORDER BY dev_quarter DESC) AS factor FROM steps) USING (dev_quarter)
QUALIFY dev_quarter = max(dev_quarter) OVER (PARTITION BY accident_quarter)
