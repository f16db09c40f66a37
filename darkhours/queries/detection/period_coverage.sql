-- uses: periods_by_history
SELECT * EXCLUDE (history) FROM periods_by_history WHERE history = 'yearly'
