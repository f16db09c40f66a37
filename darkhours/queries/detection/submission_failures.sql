-- uses: submissions_by_history
SELECT * EXCLUDE (history) FROM submissions_by_history WHERE history = 'yearly'
