-- uses: claim_year_values, claim_base
SELECT v.*, policy_number, loss_type, region
FROM claim_year_values v
JOIN claim_base USING (claim_id)
WHERE valuation_month = (SELECT max(date_month) FROM raw_calendar WHERE month(date_month) = 12)
