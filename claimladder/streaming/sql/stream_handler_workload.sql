SELECT date_trunc('week', event_timestamp)::DATE AS week_start, handler_id, count(*) AS n_events,
       count(*) FILTER (event_type = 'closed') AS n_closed, count(*) FILTER (event_type = 'reopened') AS n_reopened,
       count(*) FILTER (auto_or_manual = 'auto rule') AS n_automatic
FROM (SELECT DISTINCT * FROM raw_transactions WHERE event_timestamp IS NOT NULL)
GROUP BY ALL
