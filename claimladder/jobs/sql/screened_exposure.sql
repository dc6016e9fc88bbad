-- uses: screened_policies
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS nth_copy,
           CASE WHEN policy_number IS NULL OR inception_date IS NULL OR premium_amount IS NULL
                  OR expiration_date IS NULL OR date_month IS NULL OR earned_exposure IS NULL
                  OR earned_premium IS NULL THEN 'null_value'
                WHEN policy_number NOT IN (SELECT policy_number FROM screened_policies WHERE reason IS NULL)
                    THEN 'orphan'
                WHEN nth_copy > 1 THEN 'repeat' END AS fault
    FROM raw_exposure t
)
SELECT * EXCLUDE (nth_copy, fault),
       coalesce(fault, CASE WHEN count(*) FILTER (fault IS NULL) OVER same_key > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW same_key AS (PARTITION BY policy_number, date_month)
