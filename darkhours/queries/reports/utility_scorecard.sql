-- uses: aggregate_indicators, detect_anomalies, fleet_saturation
SELECT period, utility_id, count(*) AS units, sum(i.active)::BIGINT AS active,
       median(i.dec_approx) AS median_dec, median(fec_approx) AS median_fec,
       count(*) FILTER (severity = 'high') AS high,
       count(*) FILTER (severity = 'moderate') AS moderate, saturation
FROM aggregate_indicators i
JOIN detect_anomalies USING (period, unit_id, utility_id)
JOIN fleet_saturation USING (period, utility_id)
WHERE i.dec_approx IS NOT NULL
GROUP BY ALL
