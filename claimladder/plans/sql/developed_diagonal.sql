-- uses: latest_diagonal, cumulative_ldf_to_ultimate
SELECT d.*, coalesce(cumulative_ldf, 1) AS factor
FROM latest_diagonal d
LEFT JOIN cumulative_ldf_to_ultimate ON dev_year_from = dev_year
