-- uses: aggregate_indicators, unit_baselines, detect_anomalies, seasonal_index
SELECT i.unit_id, i.period, events, i.affected, i.dec_approx, fec_approx, active_outlier,
       baseline_median * coalesce(factor, 1) AS band_median,
       alert_limit * coalesce(factor, 1) AS band_limit, i.period % 100 = 7 AS same_month
FROM aggregate_indicators i
LEFT JOIN (FROM unit_baselines SEMI JOIN detect_anomalies USING (period, unit_id)) b
       ON b.unit_id = i.unit_id AND b.period = 202607
LEFT JOIN seasonal_index s ON s.calendar_month = i.period % 100 AND s.period = 202607
