-- uses: average_ldf
SELECT *, (SELECT product(earlier.ldf) FROM average_ldf earlier WHERE earlier.dev_year_from <= step.dev_year_from)
          AS cumulative_ldf
FROM average_ldf step
