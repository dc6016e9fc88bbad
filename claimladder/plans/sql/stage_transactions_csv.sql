-- uses: csv_records
SELECT fields[1] AS transaction_id, fields[2] AS claim_id, fields[3] AS event_type,
       try_cast(fields[4] AS TIMESTAMP) AS event_timestamp,
       fields[5] AS handler_id, fields[6] AS auto_or_manual, fields[7] AS comment
FROM csv_records
WHERE source_name = 'raw_transactions' AND is_loaded
