-- uses: cumulative_paid
SELECT * EXCLUDE (paid_to_date) FROM cumulative_paid
