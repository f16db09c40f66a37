-- uses: indicators_by_history
SELECT history, period, count(*) AS units, count(DISTINCT utility_id) AS utilities,
       units / max(units) OVER (PARTITION BY history) AS coverage,
       bool_and(period_covered) AS period_covered,
       count(*) FILTER (active_outlier) AS outlier_units,
       count(*) - count(dec_approx) AS units_without_dec,
       (rank() OVER (PARTITION BY history ORDER BY period) - 1)::INTEGER AS earlier_periods,
       earlier_periods >= 12 AS detectable
FROM indicators_by_history
GROUP BY history, period
