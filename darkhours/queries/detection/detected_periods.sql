-- uses: verdicts_by_run
SELECT period, max(run_id) AS run_id, arg_max(units, run_id) AS units, count(*)::INTEGER AS runs,
       rank() OVER (ORDER BY period DESC)::INTEGER AS place,
       period - if(period % 100 = 1, 89, 1) IN (SELECT period FROM verdicts_by_run) AS has_previous
FROM (SELECT period, run_id, count(*) AS units FROM verdicts_by_run GROUP BY ALL)
GROUP BY period
