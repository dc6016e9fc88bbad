-- uses: dated_claims, monthly_multipliers
SELECT claim_id, accident_month, coalesce(covid, 1) AS covid_frequency, coalesce(weather, 1) AS weather_severity,
       coalesce(mobility, 1) AS travel
FROM dated_claims
LEFT JOIN monthly_multipliers ON tagged_month = accident_month
