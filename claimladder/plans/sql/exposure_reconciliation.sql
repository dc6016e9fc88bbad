-- uses: earn_exposure
WITH booked AS (
    SELECT policy_number, date_trunc('month', date_month)::DATE AS date_month, count(*) AS n,
           fsum(earned_premium) AS booked_premium
    FROM raw_exposure
    WHERE policy_number IS NOT NULL
    GROUP BY ALL
)
SELECT policy_number, date_month,
       CASE WHEN n IS NULL THEN 'not_booked'
            WHEN is_expiry_month IS NULL THEN 'not_expected'
            WHEN n > 1 THEN 'booked_repeatedly'
            WHEN booked_premium IS NULL OR earned_premium IS NULL THEN 'no_premium'
            WHEN abs(booked_premium - earned_premium) > 0.001 THEN 'premium_differs' END AS finding,
       coalesce(n, 0) AS n_booked, booked_premium, earned_premium AS expected_premium
FROM earn_exposure
FULL JOIN booked USING (policy_number, date_month)
WHERE date_month <= DATE '2025-12-31' AND finding IS NOT NULL
