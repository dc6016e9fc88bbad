WITH RECURSIVE deliveries AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_month) AS batch FROM payment_feed
), states AS (
    -- The table just before each batch. It also has a row without an id, so that an empty table is still a state.
    SELECT 1::BIGINT AS batch, * FROM (SELECT payment_id, payment_date FROM raw_payments UNION ALL SELECT NULL, NULL)
    UNION ALL (
        WITH target AS (SELECT * FROM states WHERE batch < (SELECT max(batch) FROM deliveries)),
        winners AS (
            SELECT batch + 1, payment_id, payment_date
            FROM deliveries
            JOIN (SELECT batch, max(payment_date) - 90 AS threshold_date FROM target GROUP BY ALL) USING (batch)
            WHERE threshold_date IS NULL OR payment_date > threshold_date
            QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY payment_id)
        )
        SELECT batch + 1, payment_id, payment_date FROM target ANTI JOIN winners USING (payment_id)
        UNION ALL
        SELECT * FROM winners
    )
), judged AS (
    SELECT *, coalesce(threshold_date IS NULL OR payment_date > threshold_date, false) AS qualifies,
           EXISTS (SELECT 1 FROM states s WHERE s.batch = d.batch AND s.payment_id = d.payment_id) AS was_stored
    FROM deliveries d
    JOIN (SELECT batch, max(payment_date) - 90 AS threshold_date FROM states GROUP BY ALL) USING (batch)
)
SELECT delivery_id, batch_month, payment_id, threshold_date,
       CASE WHEN NOT qualifies THEN if(payment_date IS NULL, 'undated', 'too_late')
            WHEN delivery_id < max(delivery_id) OVER (PARTITION BY batch, payment_id, qualifies) THEN 'superseded'
            ELSE if(was_stored, 'updated', 'inserted') END AS outcome
FROM judged
