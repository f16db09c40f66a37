-- uses: indicators_by_history, periods_by_history, factors_by_history, baselines_by_history
-- uses: absences_by_history
SELECT history, period, unit_id, utility_id, status,
       CASE WHEN status <> 'evaluated' THEN NULL
            WHEN dec_norm > q3 + 3 * iqr THEN 'high'
            WHEN dec_norm > q3 + 1.5 * iqr THEN 'moderate'
            WHEN dec_norm < 0.25 * baseline_median THEN 'drop'
            ELSE 'normal' END AS severity,
       NULL AS absence_reason, affected, dec_approx, dec_norm
FROM (SELECT *, dec_approx / nullif(factor, 0) AS dec_norm,
             CASE WHEN unit_id = 0 THEN 'invalid_unit'
                  WHEN NOT period_covered OR NOT utility_covered THEN 'low_coverage'
                  WHEN active_outlier THEN 'active_outlier'
                  WHEN dec_approx IS NULL OR active < 100 THEN 'bad_denominator'
                  WHEN b.points IS NULL OR b.points < 12 THEN 'no_baseline'
                  ELSE 'evaluated' END AS status
      FROM (SELECT *, period % 100 AS calendar_month FROM indicators_by_history)
      JOIN (SELECT history, period FROM periods_by_history WHERE detectable) USING (history, period)
      LEFT JOIN factors_by_history USING (history, period, calendar_month)
      LEFT JOIN baselines_by_history b USING (history, period, unit_id))
UNION ALL BY NAME
SELECT history, period, unit_id, utility_id, 'absent' AS status, absence_reason
FROM absences_by_history
