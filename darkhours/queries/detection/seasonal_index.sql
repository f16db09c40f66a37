-- uses: factors_by_history
SELECT * EXCLUDE (history) FROM factors_by_history WHERE history = 'yearly'
