-- Holds only where the latest covered period has twelve periods before it.
-- uses: detect_anomalies, period_coverage
SELECT period, coalesce(severity, status) AS outcome, count(*) AS units
FROM detect_anomalies
WHERE period = (SELECT max(period) FROM period_coverage WHERE period_covered)
GROUP BY ALL
