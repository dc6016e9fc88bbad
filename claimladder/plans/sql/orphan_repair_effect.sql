-- uses: orphan_candidates, dated_claims, indexed_payments, monthly_snapshots
WITH moved AS (
    SELECT 'raw_payments' AS source_name, claim_id AS missing_key, payment_month AS booked, inflated, 0 AS reserve
    FROM indexed_payments
    UNION ALL SELECT 'raw_reserve_snapshot', claim_id, valuation_month, 0, reserve FROM monthly_snapshots
), mended AS (
    -- A limit of -1 allows no repair.
    SELECT *, if(distance <= max_distance, parent_key, missing_key) AS claim_id
    FROM (SELECT *, unnest([-1, 0, 1]) AS max_distance FROM moved)
    LEFT JOIN (FROM orphan_candidates WHERE is_sole_nearest) USING (source_name, missing_key)
), valued_claims AS (
    SELECT claim_id, accident_year, accident_month, date_month AS valued, unnest([-1, 0, 1]) AS max_distance
    FROM dated_claims JOIN raw_calendar ON month(date_month) = 12 AND date_month >= accident_month
), cells AS (
    SELECT max_distance, accident_year, valued, year(valued) - accident_year AS age,
           coalesce(sum(inflated) FILTER (booked BETWEEN accident_month AND valued), 0) AS paid,
           coalesce(sum(reserve) FILTER (booked = valued), 0) AS held, (paid + held)::DOUBLE AS incurred
    FROM valued_claims LEFT JOIN mended USING (max_distance, claim_id)
    GROUP BY max_distance, accident_year, valued
), factors AS (
    SELECT max_distance, a.age,
           product(avg(b.incurred / a.incurred)) OVER (PARTITION BY max_distance ORDER BY a.age DESC) AS factor
    FROM cells a JOIN cells b USING (max_distance, accident_year)
    WHERE b.age - a.age = 1 AND least(a.incurred, b.incurred) > 0
    GROUP BY max_distance, a.age
), latest AS (
    SELECT max_distance, accident_year, paid, held, round(incurred * coalesce(factor, 1), 2) AS ultimate
    FROM cells LEFT JOIN factors USING (max_distance, age)
    QUALIFY valued = max(valued) OVER ()
)
SELECT r.max_distance, accident_year, r.paid::DOUBLE AS paid_to_date, r.held::DOUBLE AS reserve_amount,
       r.ultimate AS ultimate_loss, (r.paid - b.paid)::DOUBLE AS paid_change,
       (r.held - b.held)::DOUBLE AS reserve_change, round(r.ultimate - b.ultimate, 2) AS ultimate_change
FROM latest r JOIN latest b USING (accident_year)
WHERE r.max_distance >= 0 AND b.max_distance = -1
