-- uses: claim_month_spine, indexed_payments, monthly_snapshots
WITH paid AS (
    SELECT s.*,
           coalesce(sum(inflated) FILTER (payment_month = valuation_month), 0) AS paid_now,
           coalesce(sum(inflated), 0) AS paid
    FROM claim_month_spine s
    LEFT JOIN indexed_payments p ON p.claim_id = s.claim_id AND payment_month BETWEEN accident_month AND valuation_month
    GROUP BY ALL
), held AS (
    SELECT claim_id, valuation_month, sum(reserve) AS reserve FROM monthly_snapshots GROUP BY ALL
)
SELECT paid.*, coalesce(reserve, 0) AS reserve
FROM paid
LEFT JOIN held USING (claim_id, valuation_month)
