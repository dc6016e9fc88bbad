WITH closes (closed) AS (
    SELECT batch_month FROM claim_feed UNION SELECT batch_month FROM payment_feed
    UNION SELECT batch_month FROM reserve_feed
), claims AS (
    SELECT closed, claim_id, year(accident_date)::INT AS accident_year, date_trunc('month',
           accident_date) AS accident_month
    FROM (SELECT * FROM raw_claims UNION ALL BY NAME SELECT * FROM claim_feed WHERE claim_id IS NOT NULL)
    JOIN closes ON coalesce(batch_month <= closed, true)
    QUALIFY rank() OVER (PARTITION BY closed, claim_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), payments AS (
    SELECT closed, claim_id, date_trunc('month', payment_date) AS date_month, payment_amount
    FROM (SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM payment_feed)
    JOIN closes ON coalesce(batch_month <= closed, true)
    QUALIFY rank() OVER (PARTITION BY closed, payment_id ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), reserves AS (
    SELECT closed, claim_id, date_trunc('month', valuation_date) AS valued,
           case_reserve_amount::DECIMAL(24, 2) + expense_reserve_amount::DECIMAL(24, 2) AS reserve
    FROM (SELECT * FROM raw_reserve_snapshot UNION ALL BY NAME SELECT * FROM reserve_feed)
    JOIN closes ON coalesce(batch_month <= closed, true)
    QUALIFY rank() OVER (
        PARTITION BY closed, claim_id, valuation_date ORDER BY batch_month DESC NULLS LAST, delivery_id DESC) = 1
), valued_claims AS (
    SELECT *
    FROM (
        SELECT *, unnest(list_distinct(list_append(
            (SELECT list(date_month) FROM raw_calendar WHERE month(date_month) = 12), closed))) AS valued
        FROM claims
    )
    WHERE valued >= accident_month
), cells AS (
    SELECT closed, accident_year, valued, coalesce(sum(paid), 0) AS paid, coalesce(sum(reserve), 0) AS reserve
    FROM (
        SELECT * FROM valued_claims LEFT JOIN reserves USING (closed, claim_id, valued)
        UNION ALL BY NAME
        SELECT v.*, round(payment_amount::DECIMAL(24, 2) * inflation_factor::DECIMAL(12, 4), 2) AS paid
        FROM valued_claims v
        JOIN payments USING (closed, claim_id)
        JOIN raw_calendar USING (date_month)
        WHERE date_month BETWEEN accident_month AND valued
    )
    GROUP BY closed, accident_year, valued
), triangles AS (
    SELECT closed, accident_year, valued, year(valued) - accident_year AS age, (paid + reserve)::DOUBLE AS incurred
    FROM cells
    WHERE valued IN (SELECT date_month FROM raw_calendar WHERE month(date_month) = 12)
), factors AS (
    SELECT closed, a.age, product(avg(b.incurred / a.incurred)) OVER (PARTITION BY closed ORDER BY a.age DESC) AS factor
    FROM triangles a
    JOIN triangles b USING (closed, accident_year)
    WHERE b.age - a.age = 1 AND least(a.incurred, b.incurred) > 0
    GROUP BY closed, a.age
), ultimates AS (
    SELECT closed, accident_year, round(incurred * coalesce(factor, 1), 2) AS ultimate_loss
    FROM triangles
    LEFT JOIN factors USING (closed, age)
    QUALIFY valued = max(valued) OVER (PARTITION BY closed)
)
SELECT closed AS batch_month, accident_year, paid::DOUBLE AS paid_to_date, reserve::DOUBLE AS reserve_amount,
       ultimate_loss
FROM cells
LEFT JOIN ultimates USING (closed, accident_year)
WHERE valued = closed
