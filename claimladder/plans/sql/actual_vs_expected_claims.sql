-- uses: expected_frequency
WITH sides AS (
    SELECT policy_number, date_month AS dated, expected_claims AS expected, 0 AS actual FROM expected_frequency
    UNION ALL
    SELECT policy_number, accident_date, 0, 1 FROM raw_claims
)
SELECT date_trunc('month', dated)::DATE AS date_month, region, fsum(expected) AS expected_claims,
       sum(actual)::BIGINT AS actual_claims, sum(actual) / nullif(fsum(expected), 0) AS actual_to_expected
FROM sides
LEFT JOIN raw_policy USING (policy_number)
WHERE dated IS NOT NULL
GROUP BY ALL
