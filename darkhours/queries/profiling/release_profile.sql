-- uses: yearly_rows, release_columns
SELECT release_name, layout,
       (SELECT count(*) FROM release_columns c WHERE c.release_name = r.release_name)::INTEGER
           AS column_count,
       count(*) AS row_count, count(DISTINCT unit_id) AS units,
       count(DISTINCT utility_id) AS utilities, count(DISTINCT start_month) AS start_months,
       min(started_at) AS first_start, max(started_at) AS last_start,
       min(period) AS first_period, max(period) AS last_period
FROM yearly_rows r
GROUP BY release_name, layout
