-- uses: yearly_rows
SELECT release_name, layout, count(*) AS rows_read,
       count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'past_cutoff') AS past_cutoff,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND feeder IS NULL) AS null_feeder,
       count(*) FILTER (fate = 'kept' AND municipality NOT BETWEEN 1000000 AND 9999999)
           AS bad_municipality,
       count(*) FILTER (fate = 'kept' AND clock_minutes > 10080) AS long_duration
FROM (SELECT *,
             CASE WHEN NOT dated THEN 'undated'
                  WHEN period IS NULL OR period > 202605 THEN 'past_cutoff'
                  WHEN preference > min(preference) FILTER (dated AND period <= 202605) OVER (
                      PARTITION BY release_name, utility_id, outage_code, started_at)
                  THEN 'duplicate'
                  ELSE 'kept' END AS fate
      FROM yearly_rows)
GROUP BY ALL
