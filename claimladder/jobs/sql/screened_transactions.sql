WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS nth_copy,
           CASE WHEN transaction_id IS NULL OR claim_id IS NULL OR event_type IS NULL
                  OR event_timestamp IS NULL OR handler_id IS NULL OR auto_or_manual IS NULL THEN 'null_value'
                WHEN event_type NOT IN ('received', 'opened', 'investigation', 'approved', 'closed', 'reopened')
                  OR auto_or_manual NOT IN ('auto rule', 'manual adjuster') THEN 'bad_value'
                WHEN nth_copy > 1 THEN 'repeat' END AS fault
    FROM raw_transactions t
)
SELECT * EXCLUDE (nth_copy, fault),
       coalesce(fault, CASE WHEN count(*) FILTER (fault IS NULL) OVER same_key > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW same_key AS (PARTITION BY transaction_id)
