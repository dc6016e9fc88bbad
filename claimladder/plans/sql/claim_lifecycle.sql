SELECT claim_id, count(transaction_id) AS n_events,
       min(event_timestamp) FILTER (event_type = 'received') AS received_at,
       min(event_timestamp) FILTER (event_type = 'opened') AS opened_at,
       min(event_timestamp) FILTER (event_type = 'approved') AS approved_at,
       min(event_timestamp) FILTER (event_type = 'closed') AS closed_at,
       max(event_timestamp) FILTER (event_type = 'closed') AS last_closed_at,
       count(*) FILTER (event_type = 'reopened') AS n_reopened,
       count(DISTINCT handler_id) FILTER (handler_id <> 'AUTO') AS n_handlers,
       (closed_at::DATE - received_at::DATE)::INT AS days_to_close
FROM raw_claims
LEFT JOIN (SELECT DISTINCT * FROM raw_transactions WHERE event_timestamp IS NOT NULL) USING (claim_id)
GROUP BY claim_id
