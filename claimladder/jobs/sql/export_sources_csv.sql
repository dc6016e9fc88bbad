WITH counted (source_name, column_name, figures) AS (
    SELECT 'raw_policy', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_policy) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_exposure', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_exposure) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_claims', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_claims) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_payments', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_reserve_snapshot', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_reserve_snapshot) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_transactions', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_calendar', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                if(typeof(min(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT]
        FROM raw_calendar) ON COLUMNS(*))
)
SELECT source_name, column_name, figures[1] AS n_rows, figures[1] - figures[2] AS n_null, figures[3] AS n_distinct,
       figures[4] AS n_chars
FROM counted
