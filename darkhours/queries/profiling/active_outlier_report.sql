-- uses: yearly_rows
SELECT *, active / unit_median AS ratio,
       count(DISTINCT unit_id) OVER (PARTITION BY release_name) AS units_involved
FROM (SELECT release_name, unit_id, start_month, arg_max(value, (copies, value)) AS active,
             median(active) OVER (PARTITION BY release_name, unit_id) AS unit_median
      FROM (SELECT release_name, unit_id, start_month, active AS value, count(*) AS copies
            FROM yearly_rows WHERE active > 0 AND started_at IS NOT NULL GROUP BY ALL)
      GROUP BY release_name, unit_id, start_month)
WHERE active > 3 * unit_median OR 3 * active < unit_median
