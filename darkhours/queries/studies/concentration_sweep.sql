-- uses: detect_anomalies, unit_month_rollup
SELECT period, threshold_pct, count(*) AS alerts,
       count(*) FILTER (top_share >= threshold_pct / 100) AS flagged,
       flagged / alerts AS flagged_share, median(top_share) AS median_top_share
FROM (SELECT period, top_share, unnest([50, 60, 70, 80, 90]) AS threshold_pct
      FROM detect_anomalies JOIN unit_month_rollup USING (period, unit_id)
      WHERE severity IN ('high', 'moderate'))
GROUP BY period, threshold_pct
