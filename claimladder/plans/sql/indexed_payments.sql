SELECT p.*, date_trunc('month', payment_date)::DATE AS payment_month, inflation_factor,
       round(payment_amount::DECIMAL(24, 2) * inflation_factor::DECIMAL(12, 4), 2) AS inflated
FROM raw_payments p
LEFT JOIN raw_calendar ON date_month = date_trunc('month', payment_date)
