SELECT 'raw_policy' AS source_name, policy_number AS row_key, inception_date AS first_date,
       expiration_date AS second_date
FROM raw_policy
WHERE expiration_date <= inception_date
UNION ALL
SELECT 'raw_claims', claim_id, accident_date, reported_date FROM raw_claims WHERE reported_date < accident_date
