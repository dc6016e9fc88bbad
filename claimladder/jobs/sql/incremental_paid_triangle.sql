-- uses: merge_claims
WITH merged_payments AS (
    SELECT * EXCLUDE (delivery_id, batch_month)
    FROM (SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM payment_feed)
    QUALIFY rank() OVER (PARTITION BY payment_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), current_cells AS (
    WITH raw_claims AS (SELECT * FROM merge_claims), raw_payments AS (SELECT * FROM merged_payments)
    SELECT * FROM (${paid_triangle})
)
SELECT current_cells.*, starting_cells.paid_to_date AS paid_before
FROM current_cells
LEFT JOIN (${paid_triangle}) starting_cells USING (accident_year, dev_month)
