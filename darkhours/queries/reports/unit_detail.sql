-- uses: unit_dimension, utility_dimension, detect_anomalies, unit_series_band, top_causes
-- uses: top_feeders
SELECT unit_id, unit_name, u.utility_id, utility_code, status, severity,
       coalesce(series, []) AS series, coalesce(julys, []) AS same_month,
       coalesce(causes, []) AS causes, coalesce(feeders, []) AS feeders, true AS feeders_available
FROM unit_dimension u
JOIN utility_dimension USING (utility_id)
LEFT JOIN (FROM detect_anomalies WHERE period = 202607) USING (unit_id)
LEFT JOIN (SELECT unit_id,
                  list(struct_pack(period, events, affected, dec_approx, fec_approx, active_outlier,
                                   band_median, band_limit) ORDER BY period) AS series,
                  list(struct_pack(period, dec_approx) ORDER BY period) FILTER (same_month) AS julys
           FROM unit_series_band GROUP BY unit_id) USING (unit_id)
LEFT JOIN (SELECT unit_id,
                  list(struct_pack(cause, events, affected, customer_hours) ORDER BY place)
                      AS causes
           FROM top_causes WHERE period = 202607 GROUP BY unit_id) USING (unit_id)
LEFT JOIN (SELECT unit_id,
                  list(struct_pack(feeder, events, affected, customer_hours) ORDER BY place)
                      AS feeders
           FROM top_feeders WHERE period = 202607 GROUP BY unit_id) USING (unit_id)
WHERE 202607 IN (SELECT period FROM detect_anomalies)
