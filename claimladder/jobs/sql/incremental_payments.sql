WITH RECURSIVE deliveries AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_month) AS batch FROM payment_feed
), states AS (
    -- Each state also has a row without an id, so that an empty table is still a state.
    SELECT 0::BIGINT AS applied, *, NULL::DATE AS batch_month
    FROM (SELECT * FROM raw_payments UNION ALL SELECT NULL, NULL, NULL, NULL)
    UNION ALL (
        WITH target AS (SELECT * FROM states WHERE applied < (SELECT max(batch) FROM deliveries)),
        winners AS (
            SELECT batch, payment_id, claim_id, payment_date, payment_amount, batch_month
            FROM deliveries
            JOIN (SELECT applied + 1 AS batch, max(payment_date) AS high_water FROM target GROUP BY ALL) USING (batch)
            WHERE high_water IS NULL OR payment_date > high_water
            QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY payment_id)
        )
        SELECT * REPLACE (applied + 1 AS applied) FROM target ANTI JOIN winners USING (payment_id)
        UNION ALL
        SELECT * FROM winners
    )
)
SELECT * EXCLUDE (applied) FROM states WHERE payment_id IS NOT NULL AND applied = (SELECT max(applied) FROM states)
