-- uses: loaded_rows
SELECT history, unit_id, max(utility_id) AS utility_id,
       max(regexp_replace(unit_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS unit_name, release_name
FROM loaded_rows
GROUP BY history, unit_id, load_order, release_name
QUALIFY load_order = max(load_order) OVER (PARTITION BY history, unit_id)
