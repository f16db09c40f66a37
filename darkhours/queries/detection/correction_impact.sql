-- uses: verdicts_by_run, detected_periods
SELECT period, unit_id,
       max(coalesce(severity, status)) FILTER (run_id = 1) AS old_outcome,
       max(coalesce(severity, status)) FILTER (run_id = 2) AS new_outcome,
       max(dec_approx) FILTER (run_id = 1) AS old_dec,
       max(dec_approx) FILTER (run_id = 2) AS new_dec
FROM verdicts_by_run
WHERE period IN (SELECT period FROM detected_periods WHERE runs = 2)
GROUP BY ALL
HAVING old_outcome IS DISTINCT FROM new_outcome
