-- uses: quality_report
SELECT count(*) FILTER (status = 'error') AS n_errors, count(*) FILTER (status = 'warn') AS n_warnings,
       n_errors = 0 AS published, (SELECT sum(m.ultimate_loss) FROM ultimate_loss m) AS candidate_ultimate
FROM quality_report
