WITH measured (source_name, column_name, figures) AS (
    SELECT 'raw_policy', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_policy) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_exposure', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_exposure) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_claims', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_claims) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_payments', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_reserve_snapshot', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_reserve_snapshot) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_transactions', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_calendar', * FROM (UNPIVOT (
        SELECT [count(*)::TEXT, count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT,
                typeof(min(COLUMNS(*)))]
        FROM raw_calendar) ON COLUMNS(*))
), typed AS (
    SELECT *, if(figures[5] IN ('INTEGER', 'BIGINT', 'DOUBLE'), figures[3:4], NULL) AS numbers,
           if(figures[5] IN ('DATE', 'TIMESTAMP'), figures[3:4], NULL) AS times
    FROM measured
)
SELECT source_name, column_name, figures[1]::BIGINT AS n_rows, n_rows - figures[2]::BIGINT AS n_null,
       numbers[1]::DOUBLE AS min_number, numbers[2]::DOUBLE AS max_number,
       times[1]::TIMESTAMP::DATE AS min_date, times[2]::TIMESTAMP::DATE AS max_date
FROM typed
