-- uses: screened_exposure, screened_payments, screened_reserves, screened_transactions
WITH attempts AS (
    SELECT 1 AS attempt, * FROM (
        WITH raw_policy AS (SELECT * EXCLUDE (reason) FROM screened_policies WHERE reason IS NULL),
        raw_exposure AS (SELECT * EXCLUDE (reason) FROM screened_exposure WHERE reason IS NULL),
        raw_claims AS (SELECT * EXCLUDE (reason) FROM screened_claims WHERE reason IS NULL),
        raw_payments AS (SELECT * EXCLUDE (reason) FROM screened_payments WHERE reason IS NULL),
        raw_reserve_snapshot AS (SELECT * EXCLUDE (reason) FROM screened_reserves WHERE reason IS NULL),
        raw_transactions AS (SELECT * EXCLUDE (reason) FROM screened_transactions WHERE reason IS NULL)
        SELECT * FROM (${publish_attempt})
    )
    UNION ALL
    SELECT 2, * FROM (${publish_attempt})
)
SELECT *, (SELECT last(e.candidate_ultimate ORDER BY e.attempt)
    FROM attempts e WHERE e.published AND e.attempt <= a.attempt)
          AS live_ultimate
FROM attempts a
