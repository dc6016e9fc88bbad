-- uses: incurred_triangle
SELECT * FROM incurred_triangle QUALIFY rank() OVER (ORDER BY valuation_year DESC) = 1
