-- uses: claim_year_values, claim_base
SELECT ['region_loss_type', 'region', 'loss_type', 'total'][grouping(region, loss_type) + 1] AS segment_level,
       region, loss_type, v.accident_year, valuation_year, dev_year, count(*) AS n_claims,
       sum(paid)::DOUBLE AS paid_to_date, sum(reserve)::DOUBLE AS reserve_amount,
       sum(incurred)::DOUBLE AS incurred_amount
FROM claim_year_values v
JOIN claim_base USING (claim_id)
GROUP BY CUBE (region, loss_type), v.accident_year, valuation_year, dev_year
