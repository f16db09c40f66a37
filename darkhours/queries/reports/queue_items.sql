-- Rounding goes through text, so that a value that prints as a half is rounded as one.
-- uses: queued_verdicts, unit_baselines, detection_context, history_gaps, fleet_saturation
-- uses: absence_notes
SELECT unit_id, unit_name, utility_code, printf('%014d', utility_id) AS utility_tax_id,
       status, severity, affected,
       round(dec_approx::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS dec_approx,
       round(dec_norm::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS dec_norm,
       round(baseline_median::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS baseline_median,
       round(iqr::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS iqr,
       round(alert_limit::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS alert_limit,
       points,
       round(iqr_score::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS iqr_score,
       reconfigured, concentrated IS TRUE AS concentrated,
       coalesce(submission_gaps, 0) AS submission_gaps, coalesce(unit_gaps, 0) AS unit_gaps,
       round(saturation::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS saturation,
       evaluated AS fleet_evaluated, regional_event, note
FROM queued_verdicts
JOIN detection_context USING (period, unit_id)
JOIN fleet_saturation USING (period, utility_id)
LEFT JOIN unit_baselines USING (period, unit_id)
LEFT JOIN history_gaps USING (period, unit_id)
LEFT JOIN absence_notes USING (period, unit_id, utility_id)
WHERE period = 202607
