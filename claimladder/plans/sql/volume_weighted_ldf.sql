-- uses: link_pairs
SELECT *, product(ldf) OVER (ORDER BY dev_year_from DESC) AS cumulative_ldf
FROM (SELECT dev_year_from, dev_year_to, sum(incurred_to) / sum(incurred_from) AS ldf FROM link_pairs GROUP BY ALL)
