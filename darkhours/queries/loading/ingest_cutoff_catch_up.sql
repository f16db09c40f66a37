-- uses: yearly_rows
WITH runs (run_id, cutoff) AS (VALUES (1::BIGINT, 202605), (2, NULL), (3, NULL)),
loads AS (
    SELECT run_id, struct_pack(utility_id, outage_code, unit_id, feeder := coalesce(feeder, ''),
                               started_at) AS fact,
           struct_pack(ended_at, period, affected, outage_type, cause, exclusion_reason, event_code,
                       occurrence_code,
                       place := if(municipality BETWEEN 1000000 AND 9999999, municipality, NULL))
               AS now
    FROM yearly_rows
    JOIN runs ON period <= coalesce(cutoff, period)
    WHERE release_name = 'outages_2026' AND dated
    QUALIFY preference = min(preference) OVER (
        PARTITION BY run_id, utility_id, outage_code, started_at))
SELECT run_id, cutoff, count(now) AS kept, count(now) - count(before) AS inserted,
       count(before) FILTER (before IS DISTINCT FROM now) AS updated,
       count(before) FILTER (before IS NOT DISTINCT FROM now) AS unchanged,
       sum(inserted) OVER (ORDER BY run_id)::BIGINT AS stored_facts
FROM runs
LEFT JOIN (SELECT *, lag(now) OVER (PARTITION BY fact ORDER BY run_id) AS before FROM loads)
    USING (run_id)
GROUP BY run_id, cutoff
