SELECT claim_id, valuation_date, case_reserve_amount, expense_reserve_amount
FROM raw_reserve_snapshot
