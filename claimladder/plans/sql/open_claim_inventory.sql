-- uses: claim_month_spine, status_events
WITH states AS (
    SELECT s.claim_id, accident_year, valuation_month, last(event_type ORDER BY event_timestamp, step) AS status
    FROM claim_month_spine s
    LEFT JOIN status_events e ON e.claim_id = s.claim_id AND event_timestamp < valuation_month + INTERVAL 1 MONTH
    WHERE valuation_month <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT accident_year, valuation_month, count(*) FILTER (status <> 'closed') AS n_open,
       count(*) FILTER (status = 'closed') AS n_closed, count(*) FILTER (status IS NULL) AS n_unseen
FROM states
GROUP BY ALL
