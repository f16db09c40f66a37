-- uses: yearly_rows
SELECT release_name, utility_id, outage_code, started_at, unit_id, feeder, ended_at, affected,
       active,
       count(*) OVER (PARTITION BY release_name, utility_id, outage_code, started_at) AS copies
FROM yearly_rows
WHERE release_name <> 'outages_2024'
QUALIFY copies > 1
