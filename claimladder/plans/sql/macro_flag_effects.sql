-- uses: closing_claim_values
WITH months AS (
    SELECT unnest(['is_covid_wave', 'is_covid_lockdown', 'is_weather_event', 'travel_boom']) AS flag_name,
           unnest([is_covid_wave, is_covid_lockdown, is_weather_event, travel_boom]) AS flag_value,
           (SELECT fsum(earned_exposure) FROM raw_exposure e WHERE date_trunc('month', e.date_month) = c.date_month)
               AS exposure,
           (SELECT count(*) FROM closing_claim_values WHERE accident_month = c.date_month) AS claims,
           (SELECT sum(incurred) FROM closing_claim_values WHERE accident_month = c.date_month) AS losses
    FROM stage_calendar c
    WHERE date_month <= (SELECT max(date_month) FROM raw_calendar WHERE month(date_month) = 12)
)
SELECT flag_name, flag_value, count(*) AS n_months, coalesce(fsum(exposure), 0) AS earned_exposure,
       sum(claims)::BIGINT AS n_claims, coalesce(sum(losses), 0)::DOUBLE AS incurred_amount,
       n_claims / nullif(earned_exposure, 0) AS frequency, incurred_amount / nullif(n_claims, 0) AS severity
FROM months
GROUP BY flag_name, flag_value
