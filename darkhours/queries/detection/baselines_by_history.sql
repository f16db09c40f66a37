-- uses: levels_by_history
SELECT history, period, unit_id, count(*)::INTEGER AS points,
       quantile_cont(level, 0.25) AS q1, median(level) AS baseline_median,
       quantile_cont(level, 0.75) AS q3, q3 - q1 AS iqr, q3 + 1.5 * iqr AS alert_limit
FROM levels_by_history
GROUP BY history, period, unit_id
