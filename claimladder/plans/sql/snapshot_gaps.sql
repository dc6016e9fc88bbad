-- uses: monthly_snapshots
WITH present AS (
    SELECT claim_id, valuation_month, coalesce(sum(reserve), 0)::DOUBLE AS reserve_before,
           lead(valuation_month) OVER (PARTITION BY claim_id ORDER BY valuation_month) AS resumed
    FROM monthly_snapshots
    WHERE claim_id IS NOT NULL AND valuation_month IS NOT NULL
    GROUP BY claim_id, valuation_month
), absent AS (
    SELECT *, unnest(range(valuation_month + INTERVAL 1 MONTH, resumed::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS missing
    FROM present
)
SELECT claim_id, min(missing) AS gap_start, max(missing) AS gap_end, count(*)::INT AS n_months,
       (count(*) FILTER (month(missing) = 12))::INT AS n_decembers, reserve_before
FROM absent
GROUP BY claim_id, valuation_month, reserve_before
