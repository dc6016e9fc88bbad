SELECT year(date_month)::INT AS accident_year, fsum(earned_premium) AS earned_premium
FROM raw_exposure
GROUP BY ALL
