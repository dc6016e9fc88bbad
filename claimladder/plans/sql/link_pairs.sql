-- uses: incurred_triangle
SELECT *, incurred_to / incurred_from AS link_ratio
FROM (
    SELECT accident_year, dev_year AS dev_year_from, dev_year + 1 AS dev_year_to, incurred_amount AS incurred_from,
           max(incurred_amount) OVER year_after AS incurred_to
    FROM incurred_triangle
    WINDOW year_after AS (PARTITION BY accident_year ORDER BY dev_year RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)
)
WHERE incurred_from > 0 AND incurred_to > 0
