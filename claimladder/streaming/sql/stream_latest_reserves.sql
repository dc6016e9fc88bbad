SELECT claim_id, valuation_date, case_reserve_amount, expense_reserve_amount, delivery_id,
       count(*) OVER (PARTITION BY claim_id) AS n_deliveries
FROM reserve_feed
WHERE claim_id IS NOT NULL AND valuation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY valuation_date DESC, batch_month DESC, delivery_id DESC) = 1
