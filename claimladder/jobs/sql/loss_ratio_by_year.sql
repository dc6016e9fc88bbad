-- uses: ultimate_by_valuation, premium_by_year
WITH exact (earning_year, twelfths) AS (
    SELECT year(date_month), sum((earned_premium * 12e8)::HUGEINT) FROM raw_exposure GROUP BY ALL
)
SELECT cells.* EXCLUDE (dev_year), sign(twelfths) * ((abs(twelfths) + 6_000_000) // 12_000_000) / 100 AS earned_premium,
       CASE WHEN twelfths <> 0 THEN round(cells.ultimate_loss / premium, 4) END AS loss_ratio
FROM ultimate_by_valuation cells
LEFT JOIN premium_by_year years (earning_year, premium) ON earning_year = accident_year
LEFT JOIN exact USING (earning_year)
