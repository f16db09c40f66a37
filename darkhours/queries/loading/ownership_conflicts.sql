-- uses: checked_rows
SELECT scope, unit_id, list(DISTINCT utility_id ORDER BY utility_id) AS utility_ids,
       count(*) AS row_count
FROM (SELECT release_name AS scope, * FROM checked_rows WHERE release_name NOT LIKE '%prior'
      UNION ALL
      SELECT 'all', * FROM checked_rows WHERE release_name SIMILAR TO 'outages_\d+')
WHERE has_times AND unit_id IS NOT NULL AND utility_id IS NOT NULL
GROUP BY scope, unit_id
HAVING count(DISTINCT utility_id) > 1
