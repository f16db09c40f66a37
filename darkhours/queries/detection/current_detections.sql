-- uses: verdicts_by_run
SELECT period, unit_id, run_id, utility_id, status, severity, affected, dec_norm
FROM verdicts_by_run
QUALIFY run_id = max(run_id) OVER (PARTITION BY period)
