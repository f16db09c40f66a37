-- uses: clean_new_outages
SELECT DISTINCT municipality, state_code AS state, state_prefix IS NOT NULL AS known
FROM clean_new_outages
LEFT JOIN state_prefixes ON state_prefix::VARCHAR = left(municipality::VARCHAR, 2)
WHERE municipality IS NOT NULL
