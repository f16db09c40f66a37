-- uses: absences_by_history
SELECT * EXCLUDE (history) FROM absences_by_history WHERE history = 'yearly'
