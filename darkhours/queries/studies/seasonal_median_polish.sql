-- uses: aggregate_indicators
WITH RECURSIVE fits AS (
    SELECT 0 AS sweep, unit_id, period, dec_approx, 0e0 AS unit_effect, 0e0 AS month_effect
    FROM aggregate_indicators
    WHERE period_covered AND utility_covered AND dec_approx > 0
    UNION ALL
    SELECT *, median(ln(dec_approx) - effect) OVER (PARTITION BY period % 100)
    FROM (SELECT sweep + 1, unit_id, period, dec_approx,
                 median(ln(dec_approx) - month_effect) OVER (PARTITION BY unit_id) AS effect
          FROM fits WHERE sweep < 10))
SELECT unit_id, period, dec_approx, exp(unit_effect) AS unit_level,
       exp(month_effect) AS season_factor,
       dec_approx / (unit_level * season_factor) AS residual_ratio
FROM fits
WHERE sweep = 10
