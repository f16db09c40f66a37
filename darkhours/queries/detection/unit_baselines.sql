-- uses: baselines_by_history
SELECT * EXCLUDE (history) FROM baselines_by_history WHERE history = 'yearly'
