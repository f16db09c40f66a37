-- uses: queued_verdicts
WITH months AS (
    SELECT period, month_number, coalesce(list(unit_id) FILTER (alert), []) AS alerting
    FROM queued_verdicts GROUP BY ALL)
SELECT m.period, len(m.alerting) AS alerts, len(p.alerting) AS previous_alerts,
       alerts - previous_alerts AS alert_change,
       CASE WHEN p.period IS NOT NULL
            THEN len([u FOR u IN m.alerting IF NOT list_contains(p.alerting, u)]) END AS entered,
       len([u FOR u IN p.alerting IF NOT list_contains(m.alerting, u)]) AS departed
FROM months m
LEFT JOIN months p ON p.month_number = m.month_number - 1
