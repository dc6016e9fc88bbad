WITH unlisted (source_name, column_name, bad_value) AS (
    SELECT 'raw_policy', 'region', region FROM raw_policy WHERE region NOT IN ('North', 'South', 'East', 'West')
    UNION ALL
    SELECT 'raw_claims', 'loss_type', loss_type FROM raw_claims
    WHERE loss_type NOT IN ('collision', 'bodily', 'glass', 'theft')
    UNION ALL
    SELECT 'raw_transactions', 'event_type', event_type FROM raw_transactions
    WHERE event_type NOT IN ('received', 'opened', 'investigation', 'approved', 'closed', 'reopened')
    UNION ALL
    SELECT 'raw_transactions', 'auto_or_manual', auto_or_manual FROM raw_transactions
    WHERE auto_or_manual NOT IN ('auto rule', 'manual adjuster')
)
SELECT *, count(*) AS n_rows FROM unlisted GROUP BY ALL
