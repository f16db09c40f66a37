-- uses: aggregate_indicators, period_coverage
SELECT period, utility_id, paired_units, overlap,
       (overlap >= 0.5 AND earlier > 0) IS TRUE AS comparable,
       CASE WHEN comparable THEN earlier END AS previous_dec,
       CASE WHEN comparable THEN 100 * (later - earlier) / earlier END AS change_pct,
       CASE WHEN NOT comparable THEN 'insufficient_overlap' END AS reason,
       comparable AND round(overlap, 3) < 0.95 AS partial_overlap
FROM (SELECT i.period, i.utility_id, count(y.dec_approx) AS paired_units,
             count(y.dec_approx) / count(*) AS overlap, median(y.dec_approx) AS earlier,
             median(i.dec_approx) FILTER (y.dec_approx IS NOT NULL) AS later
      FROM aggregate_indicators i
      LEFT JOIN aggregate_indicators y ON y.unit_id = i.unit_id AND y.period = i.period - 100
      WHERE i.dec_approx IS NOT NULL
        AND i.period IN (SELECT period FROM period_coverage WHERE detectable)
      GROUP BY ALL)
