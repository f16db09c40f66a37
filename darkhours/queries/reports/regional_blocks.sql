-- uses: queued_verdicts, fleet_saturation
SELECT period,
       rank() OVER (PARTITION BY period ORDER BY sum(v.affected) DESC, min(queue_place)) AS place,
       utility_id, single_unit AS unit_id, regional_event AS is_block, count(*) AS units,
       count(*) FILTER (severity = 'high') AS high,
       count(*) FILTER (severity = 'moderate') AS moderate, sum(v.affected)::BIGINT AS affected
FROM (SELECT *, CASE WHEN NOT regional_event THEN unit_id END AS single_unit
      FROM queued_verdicts JOIN fleet_saturation USING (period, utility_id) WHERE alert) v
GROUP BY period, utility_id, single_unit, regional_event
