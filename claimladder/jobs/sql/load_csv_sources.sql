-- uses: csv_records
SELECT source_name, names[place] AS column_name, count(*) FILTER (is_loaded) AS n_loaded,
       count(*) FILTER (NOT is_loaded AND NOT is_skipped) AS n_rejected,
       count(*) FILTER (is_loaded AND fields[place] IS NULL) AS n_null,
       count(DISTINCT fields[place]) FILTER (is_loaded) AS n_distinct
FROM (SELECT *, unnest(generate_series(1, len(names))) AS place FROM csv_records)
GROUP BY ALL
