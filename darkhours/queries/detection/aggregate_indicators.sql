-- uses: indicators_by_history
SELECT * EXCLUDE (history) FROM indicators_by_history WHERE history = 'yearly'
