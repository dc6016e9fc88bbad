SELECT *, date_trunc('month', valuation_date)::DATE AS valuation_month,
       case_reserve_amount::DECIMAL(24, 2) + expense_reserve_amount::DECIMAL(24, 2) AS reserve
FROM raw_reserve_snapshot
