-- uses: queued_verdicts
SELECT period, utility_id, count(severity) AS evaluated, count(*) FILTER (alert) AS alerts,
       alerts / nullif(evaluated, 0) AS saturation,
       evaluated >= 10 AND round(saturation, 4) >= 0.5 AS regional_event
FROM queued_verdicts
GROUP BY period, utility_id
