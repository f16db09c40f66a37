-- uses: detect_anomalies
SELECT period, count(*) AS considered,
       count(*) FILTER (status = 'evaluated') AS evaluated,
       count(*) FILTER (status = 'absent') AS absent,
       count(*) FILTER (status = 'no_baseline') AS no_baseline,
       count(*) FILTER (status = 'invalid_unit') AS invalid_unit,
       count(*) FILTER (status = 'low_coverage') AS low_coverage,
       count(*) FILTER (status = 'active_outlier') AS active_outlier,
       count(*) FILTER (status = 'bad_denominator') AS bad_denominator,
       count(*) FILTER (severity = 'high') AS high,
       count(*) FILTER (severity = 'moderate') AS moderate,
       count(*) FILTER (severity = 'normal') AS normal,
       count(*) FILTER (severity = 'drop') AS drops,
       high / greatest(evaluated, 1) AS high_share,
       moderate / greatest(evaluated, 1) AS moderate_share,
       normal / greatest(evaluated, 1) AS normal_share,
       drops / greatest(evaluated, 1) AS drop_share
FROM detect_anomalies
GROUP BY period
