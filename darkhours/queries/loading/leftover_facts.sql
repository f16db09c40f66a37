-- uses: republished_facts, clean_new_outages
SELECT utility_id, period, fate, count(*) AS events, sum(affected)::BIGINT AS affected,
       sum(affected * minutes) / 60 AS customer_hours
FROM (SELECT f.*,
             CASE WHEN EXISTS (FROM clean_new_outages c
                               WHERE c.utility_id = f.utility_id AND c.outage_code = f.outage_code
                                 AND c.started_at = f.started_at) THEN 'rekeyed'
                  WHEN EXISTS (FROM republished_facts s
                               WHERE s.layout = 'new' AND s.action = 'inserted'
                                 AND s.utility_id = f.utility_id AND s.outage_code = f.outage_code
                                 AND s.unit_id = f.unit_id AND s.feeder = f.feeder
                                 AND s.ended_at = f.ended_at) THEN 'start_corrected'
                  ELSE 'withdrawn' END AS fate
      FROM republished_facts f
      WHERE f.layout = 'new' AND f.action = 'retained')
GROUP BY ALL
