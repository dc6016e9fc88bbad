WITH months AS (
    SELECT date_trunc('month', accident_date)::DATE AS tagged_month FROM raw_claims
    UNION SELECT date_trunc('month', payment_date)::DATE FROM raw_payments
    UNION SELECT date_trunc('month', date_month)::DATE FROM raw_exposure
)
SELECT tagged_month,
       first(multiplier ORDER BY from_month, multiplier) FILTER (factor = 'covid_frequency') AS covid,
       first(multiplier ORDER BY from_month, multiplier) FILTER (factor = 'weather_severity') AS weather,
       first(multiplier ORDER BY from_month, multiplier) FILTER (factor = 'travel') AS mobility
FROM months
JOIN macro_periods ON tagged_month BETWEEN from_month AND coalesce(to_month, 'infinity')
GROUP BY ALL
