-- uses: clean_new_outages
SELECT utility_id,
       date_diff('month', started_at, make_date(period // 100, period % 100, 1))::INTEGER
           AS months_late,
       count(*) AS events, sum(c.affected)::BIGINT AS affected,
       sum(c.affected * minutes) / 60 AS customer_hours
FROM clean_new_outages c
GROUP BY ALL
