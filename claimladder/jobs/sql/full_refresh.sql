-- uses: csv_records
WITH loaded AS (
    SELECT source_name, fields AS f FROM csv_records WHERE is_loaded
), raw_claims AS (
    SELECT f[1] AS claim_id, try_cast(f[3] AS DATE) AS accident_date
    FROM loaded
    WHERE source_name = 'raw_claims'
    QUALIFY count(claim_id) OVER (PARTITION BY claim_id) = 1
), raw_payments AS (
    SELECT f[2] AS claim_id, try_cast(f[3] AS DATE) AS payment_date, try_cast(f[4] AS DOUBLE) AS payment_amount
    FROM loaded
    WHERE source_name = 'raw_payments'
), raw_reserve_snapshot AS (
    SELECT f[1] AS claim_id, try_cast(f[2] AS DATE) AS valuation_date,
           try_cast(f[3] AS DOUBLE) AS case_reserve_amount, try_cast(f[4] AS DOUBLE) AS expense_reserve_amount
    FROM loaded
    WHERE source_name = 'raw_reserve_snapshot'
), raw_exposure AS (
    SELECT try_cast(f[5] AS DATE) AS date_month, try_cast(f[7] AS DOUBLE) AS earned_premium
    FROM loaded
    WHERE source_name = 'raw_exposure'
)
SELECT * FROM (${loss_ratio_by_year})
