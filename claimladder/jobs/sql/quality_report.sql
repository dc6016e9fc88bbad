-- uses: source_checks, staging_checks, intermediate_checks, mart_checks
SELECT 'source' AS layer, * FROM source_checks
UNION ALL SELECT 'staging', * FROM staging_checks
UNION ALL SELECT 'intermediate', * FROM intermediate_checks
UNION ALL SELECT 'mart', * FROM mart_checks
