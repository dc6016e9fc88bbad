-- uses: indexed_payments, dated_claims
SELECT year(payment_date)::INT AS payment_year,
       CASE WHEN payment_amount IS NULL THEN 'no_amount'
            WHEN payment_date IS NULL THEN 'no_date'
            WHEN c.claim_id IS NULL THEN 'unknown_claim'
            WHEN accident_date IS NULL THEN 'no_accident_date'
            WHEN inflation_factor IS NULL THEN 'outside_calendar'
            WHEN payment_month < accident_month THEN 'before_accident'
            ELSE 'counted' END AS disposition,
       count(*) AS n_payments, coalesce(sum(payment_amount::DECIMAL(24, 2)), 0)::DOUBLE AS raw_amount,
       coalesce(sum(inflated), 0)::DOUBLE AS inflated_amount
FROM indexed_payments p
LEFT JOIN dated_claims c ON c.claim_id = p.claim_id
GROUP BY ALL
