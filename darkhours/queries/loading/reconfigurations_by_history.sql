-- A candidate follows an outlier directly, and no outlier follows it within the year.
-- uses: customers_by_history
SELECT history, unit_id, period,
       median(active) OVER earlier AS median_before, median(active) OVER onward AS median_after
FROM customers_by_history
WINDOW unit_year AS (PARTITION BY history, unit_id, period // 100 ORDER BY period),
       earlier AS (unit_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       onward AS (unit_year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY lag(active_outlier) OVER unit_year AND NOT bool_or(active_outlier) OVER onward
    AND count(*) OVER earlier >= 2 AND count(*) OVER onward >= 2
    AND median_before > 0 AND median_after > 0
    AND (median_before > 2 * median_after OR median_after > 2 * median_before)
