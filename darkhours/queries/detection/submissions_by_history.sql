-- uses: indicators_by_history, periods_by_history
SELECT p.history, u.utility_id, p.period, count(i.unit_id) AS units,
       median(nullif(count(i.unit_id), 0)) OVER (PARTITION BY p.history, u.utility_id)
           AS typical_units,
       2 * count(i.unit_id) < typical_units AS failed
FROM (SELECT history, utility_id, min(period) AS since FROM indicators_by_history GROUP BY ALL) u
JOIN periods_by_history p ON p.history = u.history AND p.period >= u.since
LEFT JOIN indicators_by_history i
       ON i.history = p.history AND i.period = p.period AND i.utility_id = u.utility_id
GROUP BY p.history, u.utility_id, p.period
