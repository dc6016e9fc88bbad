-- uses: status_events
SELECT transaction_id, e.claim_id, event_timestamp AS approved_at, count(payment_amount) AS n_payments,
       coalesce(sum(payment_amount::DECIMAL(24, 2)), 0)::DOUBLE AS paid_amount, min(payment_date) AS first_payment_date
FROM status_events e
LEFT JOIN raw_payments p
       ON p.claim_id = e.claim_id AND payment_amount > 0
      AND payment_date BETWEEN event_timestamp::DATE AND event_timestamp::DATE + 30
WHERE event_type = 'approved'
GROUP BY ALL
