-- For releases that break no rule; a store is not filled from any other.
-- uses: detect_anomalies, monthly_bulletin, utility_ranking, investigation_queue
-- uses: unit_series_band, top_causes
WITH alerts AS (SELECT * FROM investigation_queue WHERE request = 'alerts'),
     lists AS (UNPIVOT (SELECT top_units, escalated_units, recurring_units, absent_utility_ids
                        FROM monthly_bulletin WHERE period = 202607)
               ON COLUMNS(*) INTO NAME section VALUE ids)
SELECT section, place::INTEGER AS place, item::BIGINT AS item, figure::DOUBLE AS figure
FROM (SELECT 'periods' AS section, row_number() OVER (ORDER BY period DESC) AS place,
             period AS item, NULL AS figure
      FROM detect_anomalies GROUP BY period
      UNION ALL
      SELECT section, generate_subscripts(ids, 1), unnest(ids), NULL FROM lists
      UNION ALL
      SELECT 'ranking', place, utility_id, median_dec
      FROM utility_ranking WHERE period = 202607 AND sort_by = 'dec'
      UNION ALL
      SELECT 'queue', place, unit_id, dec_approx FROM alerts
      UNION ALL
      SELECT 'series', row_number() OVER (ORDER BY period), period, band_limit
      FROM unit_series_band WHERE unit_id = (SELECT unit_id FROM alerts WHERE place = 1)
      UNION ALL
      SELECT 'causes', place, events, customer_hours
      FROM top_causes
      WHERE period = 202607 AND unit_id = (SELECT unit_id FROM alerts WHERE place = 1))
