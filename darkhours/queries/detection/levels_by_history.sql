-- The seasonally adjusted values behind each baseline.
-- uses: past_by_history, factors_by_history
SELECT history, period, unit_id, dec_approx / factor AS level
FROM past_by_history
JOIN factors_by_history USING (history, period, calendar_month)
WHERE trusted AND factor <> 0
