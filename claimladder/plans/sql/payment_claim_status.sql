-- uses: status_events
WITH statuses AS (
    SELECT claim_id, event_timestamp::DATE AS event_date, last(event_type ORDER BY event_timestamp,
           step) AS claim_status
    FROM status_events
    GROUP BY ALL
), balances AS (
    SELECT claim_id, valuation_date AS reserve_date, sum(case_reserve_amount::DECIMAL(24, 2))::DOUBLE AS case_reserve
    FROM raw_reserve_snapshot
    WHERE case_reserve_amount IS NOT NULL
    GROUP BY ALL
)
SELECT p.*,
       (SELECT arg_max(claim_status, event_date) FROM statuses s
        WHERE s.claim_id = p.claim_id AND event_date <= payment_date) AS claim_status,
       (SELECT max(b.reserve_date) FROM balances b
        WHERE b.claim_id = p.claim_id AND b.reserve_date < payment_date) AS reserve_date,
       (SELECT arg_max(b.case_reserve, b.reserve_date) FROM balances b
        WHERE b.claim_id = p.claim_id AND b.reserve_date < payment_date) AS case_reserve
FROM raw_payments p
