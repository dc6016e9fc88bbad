-- uses: claim_year_values
WITH usable AS (
    SELECT claim_id, valuation_month AS known_in, sum(reserve) AS balance
    FROM monthly_snapshots
    JOIN dated_claims USING (claim_id)
    WHERE reserve IS NOT NULL AND valuation_month >= accident_month
    GROUP BY ALL
)
SELECT accident_year, valuation_year, sum(paid)::DOUBLE AS paid_to_date,
       coalesce(sum(balance), 0)::DOUBLE AS reserve_amount, sum(paid + coalesce(balance, 0))::DOUBLE AS incurred_amount,
       count(*) FILTER (balance <> 0 AND known_in < valuation_month) AS n_carried
FROM claim_year_values v
ASOF LEFT JOIN usable u ON u.claim_id = v.claim_id AND v.valuation_month >= u.known_in
GROUP BY ALL
