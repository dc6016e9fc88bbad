-- uses: claim_month_values
SELECT claim_id, accident_year, accident_month, valuation_month, paid_now::DOUBLE AS paid_in_month,
       paid::DOUBLE AS paid_to_date
FROM claim_month_values
