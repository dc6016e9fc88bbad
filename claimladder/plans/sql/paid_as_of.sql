-- uses: valuation_schedule
SELECT s.*, coalesce(sum(payment_amount::DECIMAL(24, 2)), 0)::DOUBLE AS paid_amount
FROM valuation_schedule s
LEFT JOIN raw_payments p ON p.claim_id = s.claim_id AND payment_date <= valuation_date
GROUP BY ALL
