SELECT policy_number, date_month, 1 / 12 AS earned_exposure, premium_amount / 12 AS earned_premium,
       date_month = expiry_month AS is_expiry_month
FROM (
    SELECT *, date_trunc('month', coalesce(expiration_date, inception_date + INTERVAL 12 MONTH)) AS expiry_month
    FROM raw_policy
)
JOIN raw_calendar ON date_month BETWEEN date_trunc('month', inception_date) AND expiry_month
