-- uses: outage_facts
WITH RECURSIVE supplies AS (
    SELECT DISTINCT utility_id, feeder, unit_id FROM outage_facts
    WHERE feeder <> '' AND unit_id <> 0),
links AS (
    SELECT DISTINCT a.unit_id, b.unit_id AS neighbour
    FROM supplies a JOIN supplies b USING (utility_id, feeder)),
reached (unit_id, origin) AS (
    SELECT DISTINCT unit_id, unit_id FROM outage_facts
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (unit_id) WHERE origin < neighbour)
SELECT unit_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, first_period,
       last_period, min(first_period) OVER (PARTITION BY family_id) AS family_first_period
FROM (SELECT unit_id, min(origin) AS family_id FROM reached GROUP BY ALL)
JOIN (SELECT unit_id, min(period) AS first_period, max(period) AS last_period
      FROM outage_facts GROUP BY ALL) USING (unit_id)
