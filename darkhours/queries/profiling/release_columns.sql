-- The columns of each publication, with Spark's names for their types.
SELECT release_name, lower(column_name) AS column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS type_name
FROM (SELECT 'outages_2024' AS release_name, * FROM (DESCRIBE outages_2024)
      UNION ALL SELECT 'outages_2025', * FROM (DESCRIBE outages_2025)
      UNION ALL SELECT 'outages_2026', * FROM (DESCRIBE outages_2026)
      UNION ALL SELECT 'outages_2026_faulty', * FROM (DESCRIBE outages_2026_faulty))
