WITH layouts (source_name, header, kinds) AS (
    VALUES
        ('raw_policy', 'policy_number,inception_date,policy_holder_id,premium_amount,region,expiration_date',
         ['text', 'date', 'bigint', 'double', 'text', 'date']),
        ('raw_exposure',
         'policy_number,inception_date,premium_amount,expiration_date,date_month,earned_exposure,earned_premium',
         ['text', 'date', 'double', 'date', 'date', 'double', 'double']),
        ('raw_claims', 'claim_id,policy_number,accident_date,reported_date,loss_type,claimant_age',
         ['text', 'text', 'date', 'date', 'text', 'int']),
        ('raw_payments', 'payment_id,claim_id,payment_date,payment_amount', ['text', 'text', 'date', 'double']),
        ('raw_reserve_snapshot', 'claim_id,valuation_date,case_reserve_amount,expense_reserve_amount',
         ['text', 'date', 'double', 'double']),
        ('raw_transactions', 'transaction_id,claim_id,event_type,event_timestamp,handler_id,auto_or_manual,comment',
         ['text', 'text', 'text', 'time', 'text', 'text', 'text'])
), split AS (
    SELECT source_name, string_split(header, ',') AS names, kinds,
           line_no = 1 OR line_text IN ('', header) AS is_skipped,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+') AS is_record,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1)] AS written
    FROM csv_lines
    JOIN layouts USING (source_name)
), typed AS (
    SELECT *, list_transform(written, lambda f, place: CASE
        WHEN kinds[place] = 'text' THEN f
        WHEN kinds[place] IN ('date', 'time') AND f LIKE '0000%' THEN NULL
        WHEN kinds[place] = 'date' AND regexp_full_match(f, '\d{4}-\d\d-\d\d') THEN try_cast(f AS DATE)::VARCHAR
        WHEN kinds[place] = 'time' AND regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(f AS TIMESTAMP)::VARCHAR
        WHEN kinds[place] = 'int' AND regexp_full_match(f, '-?\d+') THEN try_cast(f AS INT)::VARCHAR
        WHEN kinds[place] = 'bigint' AND regexp_full_match(f, '-?\d+') THEN try_cast(f AS BIGINT)::VARCHAR
        WHEN kinds[place] = 'double' AND regexp_full_match(f, '-?\d+(\.\d+)?') AND isfinite(try_cast(f AS DOUBLE))
            THEN (try_cast(f AS DOUBLE) + 0)::VARCHAR
        END) AS fields
    FROM split
)
SELECT source_name, names, fields, is_skipped,
       NOT is_skipped AND is_record AND len(written) = len(kinds)
             AND list_count(fields) = list_count(written) AS is_loaded
FROM typed
