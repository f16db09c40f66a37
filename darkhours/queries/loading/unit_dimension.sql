-- uses: units_by_history
SELECT * EXCLUDE (history) FROM units_by_history WHERE history = 'yearly'
