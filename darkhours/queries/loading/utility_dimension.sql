-- uses: loaded_rows, unit_dimension, outage_facts
SELECT n.*,
       (SELECT count(*) FROM unit_dimension u WHERE u.utility_id = n.utility_id) AS units,
       (SELECT max(f.period) FROM outage_facts f JOIN unit_dimension u USING (unit_id)
        WHERE u.utility_id = n.utility_id) AS last_submission
FROM (SELECT utility_id,
             max(regexp_replace(utility_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS utility_code,
             max(regexp_replace(utility_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS utility_name
      FROM loaded_rows
      WHERE history = 'yearly'
      GROUP BY utility_id, load_order
      QUALIFY load_order = max(load_order) OVER (PARTITION BY utility_id)) n
