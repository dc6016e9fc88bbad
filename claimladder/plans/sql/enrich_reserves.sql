-- uses: monthly_snapshots, dated_claims
SELECT claim_id, accident_year, accident_month, valuation_date, valuation_month, case_reserve_amount,
       expense_reserve_amount
FROM monthly_snapshots
LEFT JOIN dated_claims USING (claim_id)
