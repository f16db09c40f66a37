-- uses: detect_anomalies, past_by_history, seasonal_index
SELECT period, window_name, count(*) AS units, avg(points) AS mean_points,
       sum(ratios) / nullif(sum(points), 0) AS seasonal_bias,
       count(*) FILTER (dec_approx > q3 + 1.5 * (q3 - q1)) AS flagged,
       count(*) FILTER (dec_approx > q3 + 1.5 * (q3 - q1) AND severity IN ('high', 'moderate'))
           AS confirmed
FROM (SELECT d.period, d.unit_id, d.window_name, d.dec_approx, d.severity,
             count(p.seen_in) AS points, sum(p.ratio) AS ratios,
             quantile_cont(p.dec_approx, 0.25) AS q1, quantile_cont(p.dec_approx, 0.75) AS q3
      FROM (SELECT *, unnest(['same_month', 'adjacent_months', 'whole_history']) AS window_name
            FROM detect_anomalies WHERE status = 'evaluated') d
      LEFT JOIN (SELECT h.*, own.factor / nullif(target.factor, 0) AS ratio,
                        unnest([if(months_ago % 12 = 0, 'same_month', NULL),
                                if(months_ago > 1 AND months_ago % 12 IN (11, 0, 1),
                                   'adjacent_months', NULL),
                                'whole_history']) AS window_name
                 FROM past_by_history h
                 LEFT JOIN seasonal_index own
                        ON own.period = h.period AND own.calendar_month = h.calendar_month
                 LEFT JOIN seasonal_index target
                        ON target.period = h.period AND target.calendar_month = h.period % 100
                 WHERE h.history = 'yearly' AND h.trusted) p USING (period, unit_id, window_name)
      GROUP BY ALL)
GROUP BY period, window_name
