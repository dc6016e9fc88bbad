SELECT claim_id, policy_number, accident_date, reported_date, loss_type, claimant_age, md5(claim_id) AS claim_key
FROM raw_claims
