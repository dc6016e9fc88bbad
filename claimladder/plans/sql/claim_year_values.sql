-- uses: claim_month_values
SELECT *, year(valuation_month)::INT AS valuation_year, valuation_year - accident_year + 1 AS dev_year,
       paid + reserve AS incurred
FROM claim_month_values
WHERE month(valuation_month) = 12
