-- uses: ultimate_by_valuation
SELECT * FROM ultimate_by_valuation QUALIFY rank() OVER (ORDER BY valuation_year DESC) = 1
