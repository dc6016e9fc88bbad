-- uses: indexed_payments, dated_claims
SELECT payment_id, claim_id, payment_date, payment_month, year(payment_date)::INT AS payment_year, payment_amount,
       inflation_factor, inflated::DOUBLE AS payment_amount_inflated, accident_year
FROM indexed_payments
LEFT JOIN dated_claims USING (claim_id)
