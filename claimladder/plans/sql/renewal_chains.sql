WITH RECURSIVE linkable AS (
    SELECT * FROM raw_policy WHERE expiration_date > inception_date
), renewals AS (
    SELECT a.policy_number AS expiring, b.policy_number AS renewing
    FROM linkable a
    JOIN linkable b ON a.policy_holder_id = b.policy_holder_id AND a.expiration_date = b.inception_date
), links (here, there) AS (
    SELECT expiring, renewing FROM renewals UNION ALL SELECT renewing, expiring FROM renewals
), reachable (policy_number, member) AS (
    SELECT policy_number, policy_number FROM raw_policy
    UNION
    SELECT policy_number, there FROM reachable JOIN links ON here = member
), chains AS (
    SELECT r.policy_number, min(member) AS chain_id, count(*) AS n_policies, min(inception_date) AS chain_start
    FROM reachable r
    JOIN raw_policy p ON p.policy_number = member
    GROUP BY ALL
), history AS (
    SELECT r.policy_number, count(*) AS earlier_claims
    FROM reachable r
    JOIN raw_policy p USING (policy_number)
    JOIN raw_claims c ON c.policy_number = member AND accident_date < inception_date
    GROUP BY ALL
)
SELECT chains.*, coalesce(earlier_claims, 0) AS prior_claims
FROM chains
LEFT JOIN history USING (policy_number)
