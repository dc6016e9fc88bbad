SELECT year(date_month)::INT AS accident_year, region,
       fsum(earned_exposure) AS earned_exposure, fsum(earned_premium) AS earned_premium
FROM raw_exposure
LEFT JOIN raw_policy USING (policy_number)
GROUP BY ALL
