-- Every indicator row under each later period under review. The legacy years also serve 202601.
-- uses: indicators_by_history, periods_by_history
SELECT p.history, p.period, i.period AS seen_in, i.period % 100 AS calendar_month, i.unit_id,
       i.utility_id, i.dec_approx,
       i.period_covered AND i.utility_covered AND i.dec_approx IS NOT NULL AS trusted,
       date_diff('month', make_date(i.period // 100, i.period % 100, 1),
                          make_date(p.period // 100, p.period % 100, 1)) AS months_ago
FROM (SELECT history, period FROM periods_by_history WHERE detectable
      UNION SELECT 'legacy', 202601) p
JOIN indicators_by_history i ON i.history = p.history AND i.period < p.period
