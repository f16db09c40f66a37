-- uses: queued_verdicts
SELECT request, rank() OVER (PARTITION BY request ORDER BY queue_place) AS place,
       count(*) OVER (PARTITION BY request) AS total,
       unit_id, unit_name, utility_id, utility_code, status, severity, affected, dec_approx
FROM queued_verdicts
JOIN (VALUES ('alerts', 1, 50), ('absent', 1, 200), ('all', 21, 40)) r (request, low, high)
  ON CASE request WHEN 'alerts' THEN alert WHEN 'absent' THEN status = 'absent' ELSE true END
WHERE period = 202607
QUALIFY place BETWEEN low AND high
