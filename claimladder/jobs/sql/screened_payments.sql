-- uses: screened_claims
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS nth_copy,
           CASE WHEN payment_id IS NULL OR claim_id IS NULL OR payment_date IS NULL
                  OR payment_amount IS NULL THEN 'null_value'
                WHEN claim_id NOT IN (SELECT claim_id FROM screened_claims WHERE reason IS NULL) THEN 'orphan'
                WHEN nth_copy > 1 THEN 'repeat' END AS fault
    FROM raw_payments t
)
SELECT * EXCLUDE (nth_copy, fault),
       coalesce(fault, CASE WHEN count(*) FILTER (fault IS NULL) OVER same_key > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW same_key AS (PARTITION BY payment_id)
