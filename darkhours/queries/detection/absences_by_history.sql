-- uses: past_by_history, indicators_by_history, submissions_by_history
SELECT history, period, unit_id, utility_id, max(seen_in) AS last_seen,
       CASE WHEN bool_or(failed) THEN 'utility_absent'
            WHEN min(months_ago) >= 3 THEN 'unit_retired'
            ELSE 'unit_isolated' END AS absence_reason
FROM past_by_history
JOIN submissions_by_history USING (history, period, utility_id)
ANTI JOIN indicators_by_history USING (history, period, unit_id)
WHERE months_ago <= 12
GROUP BY ALL
HAVING count(*) >= 6
