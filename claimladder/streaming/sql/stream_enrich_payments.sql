-- uses: enrich_payments
SELECT DISTINCT * FROM enrich_payments
