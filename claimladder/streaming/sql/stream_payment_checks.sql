WITH judged AS (
    SELECT *, CASE WHEN claim_id IS NULL OR payment_date IS NULL OR payment_amount IS NULL THEN 'null_value'
                   WHEN claim_id NOT IN (SELECT claim_id FROM raw_claims) THEN 'unknown_claim'
                   WHEN payment_amount < 0 THEN 'negative_amount'
                   ELSE 'ok' END AS verdict
    FROM payment_feed
)
SELECT batch_month, verdict,
       CASE verdict WHEN 'ok' THEN 'pass' WHEN 'negative_amount' THEN 'warn' ELSE 'error' END AS severity,
       count(*) AS n_rows, coalesce(sum(payment_amount::DECIMAL(24, 2)), 0)::DOUBLE AS total_amount
FROM judged
GROUP BY ALL
