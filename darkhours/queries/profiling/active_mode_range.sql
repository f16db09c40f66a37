-- uses: yearly_rows
SELECT release_name, unit_id, start_month, count(DISTINCT active) AS distinct_values,
       first(active ORDER BY copies DESC, active DESC) AS active_mode,
       min(active) AS active_min, max(active) AS active_max
FROM (SELECT *, count(active) OVER (PARTITION BY release_name, unit_id, start_month, active)
                    AS copies
      FROM yearly_rows WHERE started_at IS NOT NULL)
GROUP BY ALL
