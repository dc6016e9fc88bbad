-- uses: merge_claims, merge_reserves
WITH merged_payments AS (
    SELECT * EXCLUDE (delivery_id, batch_month)
    FROM (SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM payment_feed)
    QUALIFY rank() OVER (PARTITION BY payment_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), rebuilt AS MATERIALIZED (
    WITH raw_claims AS (SELECT * EXCLUDE (batch_month, n_deliveries, change_type) FROM merge_claims),
    raw_payments AS (SELECT * FROM merged_payments),
    raw_reserve_snapshot AS (SELECT * EXCLUDE (batch_month) FROM merge_reserves)
    SELECT *, (SELECT published FROM (${publish_attempt})) AS passed FROM (${build_marts})
), stages AS (
    SELECT unnest([1, 2, 3, 4]) AS stage, * FROM (${build_marts})
), seen AS (
    SELECT stages.*, rebuilt.n_rows AS new_rows, rebuilt.control_total AS new_total,
           stage >= 2 AND NOT stages.is_stored OR stage >= 3 AND relation = 'incurred_triangle'
               OR stage = 4 AND passed AS is_new
    FROM stages JOIN rebuilt USING (relation)
)
SELECT stage, relation, layer, is_stored, if(is_new, new_rows, n_rows) AS n_rows,
       if(is_new, new_total, control_total) AS control_total
FROM seen
