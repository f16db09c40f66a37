-- uses: detect_anomalies, unit_baselines, history_gaps, unit_reconfigurations, unit_month_rollup
SELECT d.period, d.unit_id,
       CASE WHEN iqr > 0 THEN (dec_norm - baseline_median) / iqr END AS iqr_score,
       (submission_gaps >= 1) IS TRUE AS gappy_baseline,
       EXISTS (FROM unit_reconfigurations r WHERE r.unit_id = d.unit_id AND r.period <= d.period)
           AS reconfigured,
       top_share >= 0.7 AS concentrated
FROM detect_anomalies d
LEFT JOIN unit_baselines USING (period, unit_id)
LEFT JOIN history_gaps USING (period, unit_id)
LEFT JOIN unit_month_rollup USING (period, unit_id)
