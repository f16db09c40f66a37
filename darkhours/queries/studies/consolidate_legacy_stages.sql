-- uses: clean_legacy_outages
SELECT release_name, utility_id, outage_code, unit_id, feeder, started_at,
       count(*) AS stages, sum(s.affected)::BIGINT AS affected,
       sum(s.affected * minutes) / 60 AS customer_hours,
       min(ended_at) AS first_end, max(ended_at) AS last_end,
       min(ended_at) FILTER (total > 0 AND restored >= total / 2) AS half_restored_at,
       CASE WHEN count(*) = 1 THEN 'single'
            WHEN count(DISTINCT (ended_at, s.affected)) = 1 THEN 'repeated'
            WHEN count(DISTINCT ended_at) = 1 THEN 'split'
            WHEN count(DISTINCT ended_at) = count(*) THEN 'staged'
            ELSE 'mixed' END AS pattern
FROM (SELECT *, sum(affected) OVER outage AS total,
             sum(affected) OVER (outage ORDER BY ended_at) AS restored
      FROM clean_legacy_outages
      WINDOW outage AS (
          PARTITION BY release_name, utility_id, outage_code, unit_id, feeder, started_at)) s
GROUP BY release_name, utility_id, outage_code, unit_id, feeder, started_at
