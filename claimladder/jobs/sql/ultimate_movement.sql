WITH steps AS (
    SELECT batch_month AS closed, unnest([0, 1, 2, 3, 4]) AS step
    FROM (SELECT batch_month FROM claim_feed UNION SELECT batch_month FROM payment_feed
          UNION SELECT batch_month FROM reserve_feed)
), claim_versions AS (
    SELECT *, rank() OVER (PARTITION BY claim_id ORDER BY batch_month NULLS FIRST) = 1 AS is_new
    FROM (FROM raw_claims UNION ALL BY NAME FROM claim_feed WHERE claim_id IS NOT NULL)
), claims AS (
    SELECT closed, step, claim_id, year(accident_date)::INT AS accident_year,
           date_trunc('month', accident_date) AS accident_month
    FROM claim_versions
    JOIN steps ON coalesce(batch_month < closed OR batch_month = closed AND step >= if(is_new, 4, 1), true)
    QUALIFY rank() OVER (PARTITION BY closed, step, claim_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), payments AS (
    SELECT closed, step, claim_id, date_trunc('month', payment_date) AS date_month, payment_amount
    FROM (FROM raw_payments UNION ALL BY NAME FROM payment_feed)
    JOIN steps ON coalesce(batch_month < closed OR batch_month = closed AND step >= 2, true)
    QUALIFY rank() OVER (
        PARTITION BY closed, step, payment_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), reserves AS (
    SELECT closed, step, claim_id, date_trunc('month', valuation_date) AS valued,
           case_reserve_amount::DECIMAL(24, 2) + expense_reserve_amount::DECIMAL(24, 2) AS amount
    FROM (FROM raw_reserve_snapshot UNION ALL BY NAME FROM reserve_feed)
    JOIN steps ON coalesce(batch_month < closed OR batch_month = closed AND step >= 3, true)
    WHERE month(valuation_date) = 12
    QUALIFY rank() OVER (
        PARTITION BY closed, step, claim_id, valuation_date ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), valued_claims AS (
    SELECT claims.*, date_month AS valued
    FROM claims JOIN raw_calendar ON month(date_month) = 12 AND date_month >= accident_month
), cells AS (
    SELECT closed, step, accident_year, valued, year(valued) - accident_year AS age,
           coalesce(sum(amount), 0) AS incurred
    FROM (
        SELECT * FROM valued_claims LEFT JOIN reserves USING (closed, step, claim_id, valued)
        UNION ALL BY NAME
        SELECT v.*, round(payment_amount::DECIMAL(24, 2) * inflation_factor::DECIMAL(12, 4), 2) AS amount
        FROM valued_claims v JOIN payments USING (closed, step, claim_id) JOIN raw_calendar USING (date_month)
        WHERE date_month BETWEEN accident_month AND valued
    )
    GROUP BY closed, step, accident_year, valued
), factors AS (
    SELECT closed, step, a.age,
           product(avg(b.incurred::DOUBLE / a.incurred::DOUBLE)) OVER (PARTITION BY closed, step ORDER BY a.age DESC)
               AS factor
    FROM cells a JOIN cells b USING (closed, step, accident_year)
    WHERE b.age - a.age = 1 AND least(a.incurred, b.incurred) > 0
    GROUP BY closed, step, a.age
), latest AS (
    SELECT closed, step, accident_year, incurred, factor, round(incurred::DOUBLE * coalesce(factor, 1), 2) AS ultimate
    FROM cells LEFT JOIN factors USING (closed, step, age)
    QUALIFY valued = max(valued) OVER (PARTITION BY closed, step)
), years AS (
    SELECT closed, accident_year, coalesce(max(factor) FILTER (step = 0), 1) AS factor,
           coalesce(max(ultimate) FILTER (step = 0), 0) AS opening_ultimate,
           coalesce(max(ultimate) FILTER (step = 4), 0) AS closing_ultimate,
           sum(CASE step WHEN 1 THEN incurred WHEN 0 THEN -incurred ELSE 0 END)::DOUBLE AS corrected,
           sum(CASE step WHEN 2 THEN incurred WHEN 1 THEN -incurred ELSE 0 END)::DOUBLE AS paid,
           sum(CASE step WHEN 3 THEN incurred WHEN 2 THEN -incurred ELSE 0 END)::DOUBLE AS reserved,
           sum(CASE step WHEN 4 THEN incurred WHEN 3 THEN -incurred ELSE 0 END)::DOUBLE AS added
    FROM latest
    GROUP BY closed, accident_year
)
SELECT closed AS batch_month, accident_year, opening_ultimate,
       round(added * factor, 2) AS new_claims_effect, round(corrected * factor, 2) AS corrections_effect,
       round(paid * factor, 2) AS payments_effect, round(reserved * factor, 2) AS reserves_effect,
       round(closing_ultimate - opening_ultimate - new_claims_effect - corrections_effect - payments_effect
             - reserves_effect, 2) AS factors_effect,
       closing_ultimate
FROM years
