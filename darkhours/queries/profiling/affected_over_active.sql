-- uses: yearly_rows
SELECT release_name, count(*) AS row_count, count(*) FILTER (affected > active) AS violations,
       max(affected) AS max_affected, max(active) AS max_active
FROM yearly_rows
GROUP BY release_name
