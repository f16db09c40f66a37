-- uses: yearly_rows, active_mode_range
SELECT release_name, unit_months, unsteady_unit_months, count(ratio) AS units,
       quantile_cont(ratio, 0.5) AS p50_ratio, quantile_cont(ratio, 0.95) AS p95_ratio,
       quantile_cont(ratio, 0.99) AS p99_ratio, max(ratio) AS max_ratio,
       count(*) FILTER (ratio > 3) AS wide_units,
       coalesce(list(unit_id ORDER BY ratio DESC, unit_id) FILTER (ratio > 3), [])[:20]
           AS worst_unit_ids
FROM (SELECT release_name, count(*) AS unit_months,
             count(*) FILTER (distinct_values > 1) AS unsteady_unit_months
      FROM active_mode_range GROUP BY ALL)
LEFT JOIN (SELECT release_name, unit_id, max(active) / min(active) AS ratio
           FROM yearly_rows WHERE active > 0 GROUP BY ALL) USING (release_name)
GROUP BY ALL
