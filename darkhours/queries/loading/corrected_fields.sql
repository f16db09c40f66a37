-- uses: cleaned_rows
SELECT utility_id, field, count(*) FILTER (differs) AS corrected, count(*) AS matched,
       corrected / matched AS share
FROM (SELECT utility_id, field, count(DISTINCT [value]) > 1 AS differs
      FROM (SELECT utility_id, outage_code, unit_id, feeder, started_at,
                   COLUMNS(['ended_at', 'period', 'affected', 'municipality', 'outage_type',
                            'cause', 'exclusion_reason', 'event_code', 'occurrence_code'])::VARCHAR
            FROM cleaned_rows WHERE layout = 'new')
      UNPIVOT INCLUDE NULLS (value FOR field IN (
          ended_at, period, affected, municipality, outage_type, cause, exclusion_reason,
          event_code, occurrence_code))
      GROUP BY utility_id, outage_code, unit_id, feeder, started_at, field
      HAVING count(*) = 2)
GROUP BY utility_id, field
HAVING corrected > 0
