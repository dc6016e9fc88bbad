SELECT DISTINCT *,
       list_position(['received', 'opened', 'investigation', 'approved', 'closed', 'reopened'], event_type) AS step
FROM raw_transactions
WHERE step > 0 AND claim_id IS NOT NULL AND event_timestamp IS NOT NULL
