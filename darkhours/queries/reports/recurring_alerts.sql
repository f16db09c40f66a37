-- uses: queued_verdicts
SELECT period, rank() OVER (PARTITION BY period ORDER BY queue_place)::INTEGER AS place,
       unit_id, unit_name, utility_id, utility_code, severity, affected
FROM queued_verdicts v
WHERE 3 = (SELECT count(*) FROM queued_verdicts p
           WHERE p.alert AND p.unit_id = v.unit_id
             AND p.month_number BETWEEN v.month_number - 2 AND v.month_number)
QUALIFY place <= 5
