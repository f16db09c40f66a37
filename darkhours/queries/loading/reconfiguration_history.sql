-- uses: reconfigurations_by_history
SELECT unit_id, period, list_position(['first_2026', 'both_2026'], history) AS first_load,
       median_before, median_after
FROM reconfigurations_by_history
WHERE first_load IS NOT NULL
QUALIFY first_load = min(first_load) OVER (PARTITION BY unit_id, period)
