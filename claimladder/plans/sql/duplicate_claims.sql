WITH complete AS (SELECT * FROM raw_claims WHERE COLUMNS(*) IS NOT NULL), matched AS (
    SELECT *, first(claim_id) OVER (loss ORDER BY claim_id) AS first_claim_id, count(*) OVER loss AS n_claims,
           count(*) OVER (PARTITION BY policy_number) AS n_policy,
           count(*) OVER (PARTITION BY policy_number, accident_date) AS n_day,
           count(*) OVER (PARTITION BY policy_number, loss_type, claimant_age, reported_date - accident_date) AS n_alike
    FROM complete
    WINDOW loss AS (PARTITION BY policy_number, accident_date, reported_date, loss_type, claimant_age)
)
SELECT claim_id, first_claim_id, n_claims, policy_number, accident_date, reported_date, loss_type, claimant_age,
       (n_alike - n_claims) / greatest(n_policy - n_day, 1) * (n_day - 1) AS chance_matches
FROM matched
WHERE claim_id <> first_claim_id AND chance_matches <= 0.01
