SELECT *, year(accident_date)::INT AS accident_year, date_trunc('month', accident_date)::DATE AS accident_month
FROM raw_claims
