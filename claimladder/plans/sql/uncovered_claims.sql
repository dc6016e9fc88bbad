SELECT claim_id, c.policy_number, accident_date, inception_date, expiration_date,
       CASE WHEN p.policy_number IS NULL THEN 'unknown_policy'
            WHEN accident_date < inception_date THEN 'before_inception'
            WHEN accident_date > coalesce(expiration_date, inception_date + INTERVAL 12 MONTH) THEN 'after_expiration'
       END AS finding,
       (SELECT coalesce(sum(payment_amount::DECIMAL(24, 2)), 0)::DOUBLE FROM raw_payments y
        WHERE y.claim_id = c.claim_id) AS paid_amount
FROM raw_claims c
LEFT JOIN raw_policy p ON p.policy_number = c.policy_number
WHERE finding IS NOT NULL
