-- uses: claim_month_values
SELECT accident_year, date_diff('month', accident_month, valuation_month) AS dev_month,
       sum(paid)::DOUBLE AS paid_to_date, count(*) AS n_claims
FROM claim_month_values
GROUP BY ALL
