SELECT * EXCLUDE (delivery_id)
FROM (
    SELECT * FROM raw_reserve_snapshot
    UNION ALL BY NAME
    SELECT * FROM reserve_feed WHERE claim_id IS NOT NULL AND valuation_date IS NOT NULL
)
QUALIFY rank() OVER (PARTITION BY claim_id, valuation_date ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
