-- uses: screened_claims
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS nth_copy,
           CASE WHEN claim_id IS NULL OR valuation_date IS NULL OR case_reserve_amount IS NULL
                  OR expense_reserve_amount IS NULL THEN 'null_value'
                WHEN least(case_reserve_amount, expense_reserve_amount) < 0 THEN 'bad_value'
                WHEN claim_id NOT IN (SELECT claim_id FROM screened_claims WHERE reason IS NULL) THEN 'orphan'
                WHEN nth_copy > 1 THEN 'repeat' END AS fault
    FROM raw_reserve_snapshot t
)
SELECT * EXCLUDE (nth_copy, fault),
       coalesce(fault, CASE WHEN count(*) FILTER (fault IS NULL) OVER same_key > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW same_key AS (PARTITION BY claim_id, date_trunc('month', valuation_date))
