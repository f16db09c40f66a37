-- uses: release_columns
SELECT old_release, new_release, column_name,
       max(type_name) FILTER (release_name = old_release) AS old_type,
       max(type_name) FILTER (release_name = new_release) AS new_type,
       CASE WHEN old_type = new_type THEN 'same' WHEN old_type <> new_type THEN 'retyped'
            WHEN old_type IS NULL THEN 'added' ELSE 'removed' END AS drift
FROM release_columns
JOIN (VALUES ('outages_2024', 'outages_2025'), ('outages_2025', 'outages_2026'),
             ('outages_2026', 'outages_2026_faulty')) p (old_release, new_release)
  ON release_name IN (old_release, new_release)
GROUP BY old_release, new_release, column_name
