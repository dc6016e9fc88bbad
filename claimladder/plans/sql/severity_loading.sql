-- uses: monthly_multipliers
SELECT p.*, coalesce(weather, 1) AS weather_severity,
       round(payment_amount::DECIMAL(24, 2) * weather_severity::DECIMAL(12, 4), 2)::DOUBLE AS loaded_amount
FROM raw_payments p
LEFT JOIN monthly_multipliers ON tagged_month = date_trunc('month', payment_date)
