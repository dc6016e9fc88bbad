-- uses: monthly_multipliers
SELECT policy_number, date_month, coalesce(covid, 1) AS covid_frequency, coalesce(mobility, 1) AS travel,
       0.05 * covid_frequency * travel AS expected_claims
FROM raw_exposure
LEFT JOIN monthly_multipliers ON tagged_month = date_trunc('month', date_month)
