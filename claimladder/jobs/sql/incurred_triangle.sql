-- uses: claim_year_values
SELECT accident_year, valuation_year, dev_year, sum(paid)::DOUBLE AS paid_to_date,
       sum(reserve)::DOUBLE AS reserve_amount, sum(incurred)::DOUBLE AS incurred_amount
FROM claim_year_values
GROUP BY ALL
