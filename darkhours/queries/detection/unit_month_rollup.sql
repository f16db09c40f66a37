-- uses: rollup_by_history
SELECT * EXCLUDE (history) FROM rollup_by_history WHERE history = 'yearly'
