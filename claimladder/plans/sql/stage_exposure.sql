SELECT policy_number, inception_date, premium_amount, expiration_date, date_month, earned_exposure, earned_premium
FROM raw_exposure
