-- uses: queued_verdicts
SELECT period, utility_id, utility_code, count(*) AS units, last_submission,
       rank() OVER (PARTITION BY period ORDER BY count(*) DESC, utility_id)::INTEGER AS place
FROM queued_verdicts
WHERE absence_reason = 'utility_absent'
GROUP BY period, utility_id, utility_code, last_submission
