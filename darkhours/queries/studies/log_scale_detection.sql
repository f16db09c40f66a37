-- uses: detect_anomalies, levels_by_history
SELECT period, unit_id, severity,
       CASE WHEN dec_norm > 0 AND a IS NOT NULL THEN
           CASE WHEN ln(dec_norm) > b + 3 * (b - a) THEN 'high'
                WHEN ln(dec_norm) > b + 1.5 * (b - a) THEN 'moderate'
                WHEN ln(dec_norm) < a - 1.5 * (b - a) THEN 'drop'
                ELSE 'normal' END
       END AS log_severity,
       exp(a - 1.5 * (b - a)) AS lower_limit, exp(b + 1.5 * (b - a)) AS upper_limit
FROM detect_anomalies
LEFT JOIN (SELECT period, unit_id, quantile_cont(ln(level), 0.25) AS a,
                  quantile_cont(ln(level), 0.75) AS b
           FROM levels_by_history WHERE history = 'yearly' AND level > 0
           GROUP BY ALL) USING (period, unit_id)
WHERE status = 'evaluated'
