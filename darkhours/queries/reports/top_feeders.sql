-- uses: outage_facts
SELECT unit_id, period,
       rank() OVER (PARTITION BY unit_id, period
                    ORDER BY sum(f.affected * minutes) DESC, feeder)::INTEGER AS place,
       feeder, count(*) AS events, sum(f.affected)::BIGINT AS affected,
       sum(f.affected * minutes) / 60 AS customer_hours
FROM outage_facts f
WHERE layout = 'new' AND period >= 202601 AND feeder <> ''
GROUP BY unit_id, period, feeder
QUALIFY place <= 20
