-- uses: major_event_days, outage_facts
SELECT utility_id, event_start, event_end, events, excess_hours, count(*) AS units,
       sum(impact) / 60 AS customer_hours,
       first(unit_id ORDER BY impact DESC, unit_id) AS worst_unit_id,
       max(impact) / nullif(sum(impact), 0) AS worst_unit_share
FROM (SELECT utility_id, event_start, max(start_day) AS event_end, sum(events)::BIGINT AS events,
             sum(customer_hours - hours_limit) AS excess_hours
      FROM major_event_days WHERE major GROUP BY ALL) e,
     LATERAL (SELECT unit_id, sum(affected * minutes) AS impact
              FROM outage_facts f
              WHERE f.utility_id = e.utility_id
                AND started_at::DATE BETWEEN event_start AND event_end
              GROUP BY unit_id)
GROUP BY ALL
