-- uses: average_ldf
SELECT *, (SELECT product(later.ldf) FROM average_ldf later WHERE later.dev_year_from >= step.dev_year_from)
          AS cumulative_ldf
FROM average_ldf step
