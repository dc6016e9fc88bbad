SELECT date_month,
       is_covid_wave <> 0 AS is_covid_wave,
       is_covid_lockdown <> 0 AS is_covid_lockdown,
       is_weather_event <> 0 AS is_weather_event,
       travel_boom <> 0 AS travel_boom,
       inflation_factor AS macro_inflation_factor
FROM raw_calendar
