SELECT policy_number, policy_holder_id, inception_date, expiration_date, region, premium_amount,
       md5(policy_number) AS policy_key
FROM raw_policy
