-- uses: claim_year_values
SELECT earlier.accident_year, earlier.valuation_year AS reserve_year, later.valuation_year,
       sum(earlier.reserve)::DOUBLE AS held_reserve, sum(later.paid - earlier.paid)::DOUBLE AS paid_since,
       sum(later.reserve)::DOUBLE AS remaining_reserve, sum(earlier.incurred - later.incurred)::DOUBLE AS runoff_result,
       sum(earlier.incurred - later.incurred)::DOUBLE / nullif(sum(earlier.reserve), 0)::DOUBLE AS runoff_ratio,
       sum(if(earlier.reserve = 0, later.incurred - earlier.paid, 0))::DOUBLE AS unreserved_cost
FROM claim_year_values earlier
JOIN claim_year_values later ON later.claim_id = earlier.claim_id AND later.valuation_year > earlier.valuation_year
GROUP BY ALL
