-- uses: link_pairs
SELECT dev_year_from, dev_year_to, avg(link_ratio) AS ldf FROM link_pairs GROUP BY ALL
