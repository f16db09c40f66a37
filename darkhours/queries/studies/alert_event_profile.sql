-- uses: detect_anomalies, outage_facts
SELECT *
FROM (SELECT period, unit_id, count(*) AS events, median(minutes) AS median_minutes,
             avg(minutes) AS mean_minutes, avg(affected) AS affected_per_event,
             coalesce(sum(affected * minutes) FILTER (minutes > 10080), 0)
                 / nullif(sum(affected * minutes), 0) AS long_share,
             median(events) OVER earlier AS usual_events,
             median(median_minutes) OVER earlier AS usual_minutes,
             median(affected_per_event) OVER earlier AS usual_affected
      FROM outage_facts
      GROUP BY period, unit_id
      WINDOW earlier AS (PARTITION BY unit_id ORDER BY period
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SEMI JOIN (FROM detect_anomalies WHERE severity IN ('high', 'moderate')) USING (period, unit_id)
