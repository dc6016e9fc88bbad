-- uses: source_checks, staging_checks
SELECT *
FROM (SELECT 'source' AS layer, * FROM source_checks UNION ALL SELECT 'staging', * FROM staging_checks)
WHERE check_name IN ('not_null', 'non_negative', 'date_order')
  AND column_name NOT IN ('policy_key', 'claim_key', 'macro_inflation_factor')
