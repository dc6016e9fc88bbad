WITH states AS (
    SELECT closed, row_number() OVER (ORDER BY closed NULLS FIRST) AS state,
           lead(closed) OVER (ORDER BY closed NULLS FIRST) AS next_closed
    FROM (SELECT NULL::DATE AS closed UNION SELECT batch_month FROM claim_feed
          UNION SELECT batch_month FROM payment_feed UNION SELECT batch_month FROM reserve_feed)
), claims AS (
    SELECT state, claim_id, policy_number
    FROM (FROM raw_claims UNION ALL BY NAME FROM claim_feed WHERE claim_id IS NOT NULL)
    JOIN states ON batch_month IS NULL OR batch_month <= closed
    QUALIFY rank() OVER (PARTITION BY state, claim_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), payments AS (
    SELECT state, payment_id, claim_id
    FROM (FROM raw_payments UNION ALL BY NAME FROM payment_feed)
    JOIN states ON batch_month IS NULL OR batch_month <= closed
    QUALIFY rank() OVER (PARTITION BY state, payment_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), snapshots AS (
    SELECT state, claim_id, valuation_date
    FROM (FROM raw_reserve_snapshot UNION ALL BY NAME
          FROM reserve_feed WHERE claim_id IS NOT NULL AND valuation_date IS NOT NULL)
    JOIN states ON batch_month IS NULL OR batch_month <= closed
    QUALIFY rank() OVER (
        PARTITION BY state, claim_id, valuation_date ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), keyed (state, check_name, key_id, key_date) AS (
    SELECT state, 'payment', payment_id, NULL::DATE FROM payments
    UNION ALL SELECT state, 'claim_date', claim_id, valuation_date FROM snapshots
    UNION ALL SELECT state, 'claim_month', claim_id, date_trunc('month', valuation_date)::DATE FROM snapshots
    UNION ALL SELECT state, 'orphan_claim', policy_number, NULL FROM claims ANTI JOIN raw_policy USING (policy_number)
    UNION ALL SELECT state, 'orphan_payment', claim_id, NULL FROM payments ANTI JOIN claims USING (state, claim_id)
    UNION ALL SELECT state, 'orphan_snapshot', claim_id, NULL FROM snapshots ANTI JOIN claims USING (state, claim_id)
), failures AS (
    SELECT state, check_name, key_id, key_date, count(*) AS n_rows
    FROM keyed
    GROUP BY state, check_name, key_id, key_date
    HAVING if(check_name LIKE 'orphan%', key_id IS NOT NULL, count(*) > 1)
), runs AS (
    SELECT *, state - row_number() OVER (PARTITION BY check_name, key_id, key_date ORDER BY state) AS run
    FROM failures JOIN states USING (state)
)
SELECT check_name, key_id, key_date, first(closed ORDER BY state) AS opened_month,
       last(next_closed ORDER BY state) AS resolved_month, last(n_rows ORDER BY state) AS n_rows
FROM runs
GROUP BY check_name, key_id, key_date, run
