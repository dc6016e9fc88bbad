-- uses: claim_year_values
SELECT claim_id, accident_year, valuation_year, date_diff('month', accident_month, valuation_month) AS dev_month,
       paid::DOUBLE AS paid_to_date, coalesce(s.reserve, 0)::DOUBLE AS reserve_amount,
       (paid + coalesce(s.reserve, 0))::DOUBLE AS incurred_amount
FROM claim_year_values
LEFT JOIN monthly_snapshots s USING (claim_id, valuation_month)
