-- uses: incurred_triangle
SELECT * FROM incurred_triangle
