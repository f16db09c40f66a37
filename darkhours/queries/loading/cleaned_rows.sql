-- Every publication cleaned alone.
-- uses: raw_rows
SELECT * REPLACE (
           coalesce(feeder, '') AS feeder,
           CASE WHEN length(municipality::VARCHAR) = 7 AND municipality > 0
                THEN municipality END AS municipality),
       row_number() OVER (
           PARTITION BY release_name, utility_id, outage_code, unit_id, coalesce(feeder, ''),
                        started_at
           ORDER BY ended_at, affected, active, outage_type, cause)::INTEGER AS seq,
       round((epoch_us(ended_at) - epoch_us(started_at)) / 60e6)::BIGINT AS minutes,
       exclusion_reason <> 'Não houve Expurgo' AS excluded
FROM (SELECT * FROM raw_rows
      WHERE dated AND period IS NOT NULL
      QUALIFY layout = 'legacy' OR preference = min(preference) OVER (
          PARTITION BY release_name, utility_id, outage_code, started_at))
