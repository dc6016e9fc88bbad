SELECT claim_id, dev_month, (accident_date + to_months(dev_month))::DATE AS valuation_date
FROM (SELECT *, unnest(range(120))::INT AS dev_month FROM raw_claims)
WHERE valuation_date <= DATE '2025-12-31'
