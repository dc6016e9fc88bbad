-- uses: dated_claims
SELECT claim_id, accident_year, accident_month, date_month AS valuation_month
FROM dated_claims
JOIN raw_calendar ON date_month >= accident_month
