-- uses: status_events
SELECT claim_id, event_type AS status, event_timestamp AS status_at, handler_id, count(*) OVER claim AS n_events,
       count(*) FILTER (event_type = 'reopened') OVER claim AS n_reopened
FROM status_events
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_timestamp DESC, step DESC, transaction_id DESC) = 1
