-- The monthly series of each unit, from raw rows.
-- uses: yearly_rows
SELECT *, customer_hours / nullif(active, 0) AS raw_dec
FROM (SELECT release_name, unit_id, start_month, count(*) AS events,
             sum(affected * clock_minutes) / 60 AS customer_hours,
             first(active ORDER BY copies DESC, active DESC) AS active
      FROM (SELECT *, count(active) OVER (PARTITION BY release_name, unit_id, start_month, active)
                          AS copies
            FROM yearly_rows WHERE ended_at >= started_at)
      GROUP BY ALL)
