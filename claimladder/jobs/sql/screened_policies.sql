WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS nth_copy,
           CASE WHEN policy_number IS NULL OR inception_date IS NULL OR policy_holder_id IS NULL
                  OR premium_amount IS NULL OR region IS NULL OR expiration_date IS NULL THEN 'null_value'
                WHEN region NOT IN ('North', 'South', 'East', 'West') THEN 'bad_value'
                WHEN expiration_date <= inception_date THEN 'date_order'
                WHEN nth_copy > 1 THEN 'repeat' END AS fault
    FROM raw_policy t
)
SELECT * EXCLUDE (nth_copy, fault),
       coalesce(fault, CASE WHEN count(*) FILTER (fault IS NULL) OVER same_key > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW same_key AS (PARTITION BY policy_number)
