-- uses: loaded_rows
SELECT history, unit_id, period, active, year_median,
       year_median > 0 AND (active > 3 * year_median OR 3 * active < year_median) AS active_outlier
FROM (SELECT history, load_order, unit_id, period, arg_max(value, (copies, value)) AS active,
             median(active) OVER (PARTITION BY history, load_order, unit_id, period // 100)
                 AS year_median
      FROM (SELECT history, load_order, unit_id, period, active AS value, count(*) AS copies
            FROM loaded_rows WHERE active IS NOT NULL GROUP BY ALL)
      GROUP BY history, load_order, unit_id, period)
QUALIFY load_order = max(load_order) OVER (PARTITION BY history, unit_id, period)
