-- uses: verdicts_by_history
SELECT 1::BIGINT AS run_id, * FROM verdicts_by_history WHERE history = 'before'
UNION ALL
SELECT 2, * FROM verdicts_by_history WHERE history = 'after' AND period // 100 = 2026
