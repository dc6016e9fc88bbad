WITH versions AS (
    SELECT * FROM raw_claims UNION ALL BY NAME SELECT * FROM claim_feed WHERE claim_id IS NOT NULL
), latest AS (
    SELECT * EXCLUDE (delivery_id), count(delivery_id) OVER (PARTITION BY claim_id) AS n_deliveries
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT *,
       CASE WHEN claim_id NOT IN (SELECT claim_id FROM raw_claims) THEN 'inserted'
            WHEN claim_id IN (SELECT claim_id FROM (SELECT * EXCLUDE (batch_month, n_deliveries) FROM latest
                                                    EXCEPT SELECT * FROM raw_claims)) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM latest
