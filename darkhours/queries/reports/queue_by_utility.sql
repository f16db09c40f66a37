-- uses: queued_verdicts, fleet_saturation
SELECT period, utility_id,
       rank() OVER (PARTITION BY period ORDER BY count(*) FILTER (alert) DESC, min(queue_place))
           ::INTEGER AS place,
       count(*) FILTER (alert) AS alerts, saturation, regional_event,
       list(unit_id ORDER BY queue_place) AS unit_ids
FROM queued_verdicts
JOIN fleet_saturation USING (period, utility_id)
WHERE queue_place <= 200
GROUP BY period, utility_id, saturation, regional_event
