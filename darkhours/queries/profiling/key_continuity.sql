-- uses: yearly_rows
SELECT old_release, new_release, entity,
       count(*) FILTER (in_old) AS old_keys, count(*) FILTER (in_new) AS new_keys,
       count(*) FILTER (in_old AND in_new) AS in_both,
       count(*) FILTER (NOT in_new) AS only_old, count(*) FILTER (NOT in_old) AS only_new
FROM (SELECT old_release, new_release, entity, id, feeder,
             bool_or(release_name = old_release) AS in_old,
             bool_or(release_name = new_release) AS in_new
      FROM (SELECT release_name, 'feeder' AS entity, utility_id AS id, feeder FROM yearly_rows
            UNION SELECT release_name, 'utility', utility_id, NULL FROM yearly_rows
            UNION SELECT release_name, 'unit', unit_id, NULL FROM yearly_rows)
      JOIN (VALUES ('outages_2024', 'outages_2025'), ('outages_2025', 'outages_2026'),
                   ('outages_2024', 'outages_2026')) p (old_release, new_release)
        ON release_name IN (old_release, new_release)
      GROUP BY ALL)
GROUP BY ALL
