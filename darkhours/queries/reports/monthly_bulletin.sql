-- uses: detection_counts, queue_turnover, severity_escalations, recurring_alerts
-- uses: most_saturated_utility, absent_utilities, queued_verdicts
SELECT c.period, considered, c.evaluated, absent, no_baseline, high, moderate, normal, drops,
       previous_alerts, entered, departed,
       ARRAY(SELECT unit_id FROM severity_escalations e WHERE e.period = c.period ORDER BY place)
           AS escalated_units,
       ARRAY(SELECT unit_id FROM recurring_alerts r WHERE r.period = c.period ORDER BY place)
           AS recurring_units,
       (SELECT count(DISTINCT v.period) FROM queued_verdicts v
        WHERE c.period // 100 * 12 + c.period % 100 - v.month_number BETWEEN 0 AND 2)::INTEGER
           AS recurrence_periods,
       s.utility_id AS saturated_utility_id, saturation, regional_event IS TRUE AS regional_event,
       ARRAY(SELECT a.utility_id FROM absent_utilities a WHERE a.period = c.period ORDER BY place)
           AS absent_utility_ids,
       (ARRAY(SELECT unit_id FROM queued_verdicts v WHERE v.period = c.period AND alert
              ORDER BY queue_place))[:3] AS top_units
FROM detection_counts c
JOIN queue_turnover USING (period)
LEFT JOIN most_saturated_utility s USING (period)
