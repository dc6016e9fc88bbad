-- uses: stage_policies, stage_exposure, stage_claims, stage_payments, stage_reserves, stage_transactions
-- uses: stage_calendar
WITH counts (relation, check_name, severity, column_name, n_failures) AS (
    SELECT 'stage_policies', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*))
                 FROM stage_policies) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_exposure', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*))
                 FROM stage_exposure) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_claims', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*))
                 FROM stage_claims) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_payments', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*))
                 FROM stage_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_reserves', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*))
                 FROM stage_reserves) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_calendar', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*))
                 FROM stage_calendar) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_transactions', 'not_null', 'error', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (comment)))
                 FROM stage_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_policies', 'unique', 'error', 'policy_number', count(*)
    FROM (SELECT 1 FROM stage_policies GROUP BY policy_number HAVING count(policy_number) > 1)
    UNION ALL
    SELECT 'stage_policies', 'unique', 'error', 'policy_key', count(*)
    FROM (SELECT 1 FROM stage_policies GROUP BY policy_key HAVING count(policy_key) > 1)
    UNION ALL
    SELECT 'stage_claims', 'unique', 'error', 'claim_id', count(*)
    FROM (SELECT 1 FROM stage_claims GROUP BY claim_id HAVING count(claim_id) > 1)
    UNION ALL
    SELECT 'stage_claims', 'unique', 'error', 'claim_key', count(*)
    FROM (SELECT 1 FROM stage_claims GROUP BY claim_key HAVING count(claim_key) > 1)
    UNION ALL
    SELECT 'stage_payments', 'unique', 'error', 'payment_id', count(*)
    FROM (SELECT 1 FROM stage_payments GROUP BY payment_id HAVING count(payment_id) > 1)
    UNION ALL
    SELECT 'stage_transactions', 'unique', 'error', 'transaction_id', count(*)
    FROM (SELECT 1 FROM stage_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
    UNION ALL
    SELECT 'stage_calendar', 'unique', 'error', 'date_month', count(*)
    FROM (SELECT 1 FROM stage_calendar GROUP BY date_month HAVING count(date_month) > 1)
    UNION ALL
    SELECT 'stage_exposure', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM stage_exposure GROUP BY policy_number, date_month HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_reserves', 'grain', 'error', '*', count(*)
    FROM (SELECT 1 FROM stage_reserves GROUP BY claim_id, valuation_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_policies', 'accepted_values', 'error', 'region', count(DISTINCT region)
    FROM stage_policies WHERE region NOT IN ('North', 'South', 'East', 'West')
    UNION ALL
    SELECT 'stage_claims', 'accepted_values', 'error', 'loss_type', count(DISTINCT loss_type)
    FROM stage_claims WHERE loss_type NOT IN ('collision', 'bodily', 'glass', 'theft')
    UNION ALL
    SELECT 'stage_transactions', 'accepted_values', 'error', 'event_type', count(DISTINCT event_type)
    FROM stage_transactions
    WHERE event_type NOT IN ('received', 'opened', 'investigation', 'approved', 'closed', 'reopened')
    UNION ALL
    SELECT 'stage_transactions', 'accepted_values', 'error', 'auto_or_manual', count(DISTINCT auto_or_manual)
    FROM stage_transactions WHERE auto_or_manual NOT IN ('auto rule', 'manual adjuster')
    UNION ALL
    SELECT 'stage_calendar', 'accepted_values', 'error', 'is_covid_wave', count(DISTINCT is_covid_wave)
    FROM stage_calendar WHERE is_covid_wave NOT IN (true, false)
    UNION ALL
    SELECT 'stage_calendar', 'accepted_values', 'error', 'is_covid_lockdown', count(DISTINCT is_covid_lockdown)
    FROM stage_calendar WHERE is_covid_lockdown NOT IN (true, false)
    UNION ALL
    SELECT 'stage_calendar', 'accepted_values', 'error', 'is_weather_event', count(DISTINCT is_weather_event)
    FROM stage_calendar WHERE is_weather_event NOT IN (true, false)
    UNION ALL
    SELECT 'stage_calendar', 'accepted_values', 'error', 'travel_boom', count(DISTINCT travel_boom)
    FROM stage_calendar WHERE travel_boom NOT IN (true, false)
    UNION ALL
    SELECT 'stage_policies', 'date_order', 'error', 'expiration_date', count(*)
    FROM stage_policies WHERE expiration_date <= inception_date
    UNION ALL
    SELECT 'stage_claims', 'date_order', 'error', 'reported_date', count(*)
    FROM stage_claims WHERE reported_date < accident_date
    UNION ALL
    SELECT 'stage_policies', 'non_negative', 'warn', 'premium_amount', count(*)
    FROM stage_policies t WHERE t.premium_amount < 0
    UNION ALL
    SELECT 'stage_exposure', 'non_negative', 'warn', 'earned_exposure', count(*)
    FROM stage_exposure t WHERE t.earned_exposure < 0
    UNION ALL
    SELECT 'stage_reserves', 'non_negative', 'warn', 'case_reserve_amount', count(*)
    FROM stage_reserves t WHERE t.case_reserve_amount < 0
)
SELECT relation, check_name, column_name, severity, n_failures, if(n_failures = 0, 'pass', severity) AS status
FROM counts
