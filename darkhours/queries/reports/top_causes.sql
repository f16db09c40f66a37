-- uses: outage_facts
SELECT unit_id, period,
       rank() OVER (PARTITION BY unit_id, period
                    ORDER BY sum(f.affected * minutes) DESC, cause NULLS LAST)::INTEGER AS place,
       cause, count(*) AS events, sum(f.affected)::BIGINT AS affected,
       sum(f.affected * minutes) / 60 AS customer_hours
FROM outage_facts f
GROUP BY unit_id, period, cause
QUALIFY place <= 10
