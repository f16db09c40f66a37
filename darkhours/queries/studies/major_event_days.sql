-- Quartiles of whole customer-minutes are fourths, which doubles hold exactly.
-- uses: outage_facts
WITH days AS (SELECT utility_id, started_at::DATE AS start_day, count(*) AS events,
                     count(DISTINCT unit_id) AS units, sum(affected * minutes)::DOUBLE AS impact
              FROM outage_facts GROUP BY ALL),
     fenced AS (SELECT d.*, count(h.impact) AS points,
                       IF(count(h.impact) >= 12,
                          4 * quantile_cont(h.impact, 0.75) - 3 * quantile_cont(h.impact, 0.25),
                          NULL) AS fence
                FROM days d
                LEFT JOIN days h
                       ON h.utility_id = d.utility_id
                      AND h.start_day < date_trunc('month', d.start_day)
                GROUP BY ALL),
     runs AS (SELECT *, start_day - row_number() OVER (PARTITION BY utility_id, major
                                                       ORDER BY start_day)::INTEGER AS run
              FROM (SELECT *, coalesce(impact > fence, false) AS major FROM fenced))
SELECT utility_id, start_day, events, units, impact / 60 AS customer_hours, points,
       fence / 60 AS hours_limit, major,
       min(start_day) FILTER (major) OVER (PARTITION BY utility_id, major, run) AS event_start
FROM runs
