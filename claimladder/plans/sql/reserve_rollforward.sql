-- uses: claim_month_values
WITH months AS (
    SELECT accident_year, valuation_month, sum(paid_now) AS paid, sum(reserve) AS held
    FROM claim_month_values
    WHERE valuation_month <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT m.accident_year, m.valuation_month, coalesce(prior.held, 0)::DOUBLE AS opening_reserve,
       m.paid::DOUBLE AS paid_in_month, m.held::DOUBLE AS closing_reserve,
       (m.paid + m.held - coalesce(prior.held, 0))::DOUBLE AS incurred_change
FROM months m
LEFT JOIN months prior ON prior.accident_year = m.accident_year
      AND prior.valuation_month + INTERVAL 1 MONTH = m.valuation_month
