-- uses: aggregate_indicators
SELECT count(*) AS unit_months, count(*) FILTER (NOT period_covered) AS uncovered,
       count(*) FILTER (active_outlier) AS outliers, count(*) - count(dec_approx) AS without_dec
FROM aggregate_indicators
