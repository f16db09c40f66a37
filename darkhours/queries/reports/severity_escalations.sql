-- uses: queued_verdicts
SELECT v.period, rank() OVER (PARTITION BY v.period ORDER BY v.queue_place)::INTEGER AS place,
       v.unit_id, v.unit_name, v.utility_id, v.utility_code, v.affected
FROM queued_verdicts v
JOIN queued_verdicts p ON p.unit_id = v.unit_id AND p.month_number = v.month_number - 1
WHERE v.severity = 'high' AND p.severity = 'moderate'
QUALIFY place <= 5
