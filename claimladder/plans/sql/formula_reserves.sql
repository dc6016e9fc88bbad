-- uses: paid_as_of, macro_factors
WITH severity (loss_type, mu, sigma) AS (
    VALUES ('collision', 9.2, 0.7), ('bodily', 10.2, 0.8), ('glass', 7.5, 0.4), ('theft', 9.0, 0.6)
), estimates AS (
    SELECT p.*, exp(mu + sigma ** 2 / 2) * weather_severity AS expected_loss,
           greatest(expected_loss * (0.6 + 0.4 * (1 - exp(-dev_month / 18))) - paid_amount, 0) AS unpaid
    FROM paid_as_of p
    JOIN raw_claims USING (claim_id)
    JOIN severity USING (loss_type)
    JOIN macro_factors USING (claim_id)
)
SELECT * EXCLUDE (unpaid), round(unpaid, 2) AS case_reserve_amount, round(unpaid * 0.1, 2) AS expense_reserve_amount
FROM estimates
