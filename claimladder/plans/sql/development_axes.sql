-- uses: cumulative_paid
SELECT claim_id, accident_year, accident_month, valuation_month, year(valuation_month)::INT AS valuation_year,
       12 * (valuation_year - accident_year) + month(valuation_month) - month(accident_month) AS development_month,
       valuation_year - accident_year + 1 AS development_year, development_month / 3 AS development_quarter,
       paid_in_month, paid_to_date
FROM cumulative_paid
