-- uses: verdicts_by_history
SELECT * EXCLUDE (history) FROM verdicts_by_history WHERE history = 'yearly'
