-- uses: yearly_rows
SELECT length(coalesce(municipality::VARCHAR, ''))::INTEGER AS digits, count(*) AS row_count,
       min(municipality) AS min_code, max(municipality) AS max_code
FROM yearly_rows
WHERE release_name = 'outages_2026'
GROUP BY digits
