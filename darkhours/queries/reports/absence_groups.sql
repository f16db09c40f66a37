-- uses: absence_notes
SELECT period, utility_id, absence_reason,
       rank() OVER (PARTITION BY period ORDER BY count(*) DESC, min(unit_id)) AS place,
       count(*) AS units, list(unit_id ORDER BY unit_id) AS unit_ids,
       first(since ORDER BY unit_id) AS since, first(note ORDER BY unit_id) AS note
FROM absence_notes
GROUP BY period, utility_id, absence_reason
