WITH records (source_name, row_key, record) AS (
    SELECT 'raw_policy', policy_number, to_json(t) FROM raw_policy t
    UNION ALL SELECT 'raw_exposure', policy_number, to_json(t) FROM raw_exposure t
    UNION ALL SELECT 'raw_claims', claim_id, to_json(t) FROM raw_claims t
    UNION ALL SELECT 'raw_payments', payment_id, to_json(t) FROM raw_payments t
    UNION ALL SELECT 'raw_reserve_snapshot', claim_id, to_json(t) FROM raw_reserve_snapshot t
    UNION ALL SELECT 'raw_transactions', transaction_id, to_json(t) FROM (SELECT * EXCLUDE (comment)
        FROM raw_transactions) t
)
SELECT source_name, row_key,
       array_to_string([name FOR name IN json_keys(record) IF json_type(record, name) = 'NULL'], ',') AS null_columns
FROM records
WHERE null_columns <> ''
