-- uses: dated_claims, stage_calendar
SELECT claim_id, md5(claim_id) AS claim_key, policy_number, accident_date, reported_date, accident_year,
       accident_month, loss_type, claimant_age, region,
       is_covid_wave AS covid_wave_flag, is_covid_lockdown AS covid_lockdown_flag,
       is_weather_event AS weather_event_flag, travel_boom AS travel_boom_flag
FROM dated_claims
LEFT JOIN raw_policy USING (policy_number)
LEFT JOIN stage_calendar ON date_month = accident_month
