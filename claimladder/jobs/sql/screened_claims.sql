-- uses: screened_policies
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS nth_copy,
           CASE WHEN claim_id IS NULL OR policy_number IS NULL OR accident_date IS NULL
                  OR reported_date IS NULL OR loss_type IS NULL OR claimant_age IS NULL THEN 'null_value'
                WHEN loss_type NOT IN ('collision', 'bodily', 'glass', 'theft') THEN 'bad_value'
                WHEN reported_date < accident_date THEN 'date_order'
                WHEN policy_number NOT IN (SELECT policy_number FROM screened_policies WHERE reason IS NULL)
                    THEN 'orphan'
                WHEN nth_copy > 1 THEN 'repeat' END AS fault
    FROM raw_claims t
)
SELECT * EXCLUDE (nth_copy, fault),
       coalesce(fault, CASE WHEN count(*) FILTER (fault IS NULL) OVER same_key > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW same_key AS (PARTITION BY claim_id)
