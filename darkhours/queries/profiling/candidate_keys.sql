-- uses: yearly_rows
SELECT release_name, candidate, sum(size)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (size = 1) AS single_row_keys, avg(size) AS mean_rows,
       max(size) AS max_rows, row_count = distinct_keys AS is_unique
FROM (SELECT release_name, candidate, count(*) AS size
      FROM (SELECT *, unnest(['code', 'start', 'unit', 'feeder', 'full', 'event']) AS candidate
            FROM yearly_rows)
      WHERE candidate <> 'event' OR layout = 'new'
      GROUP BY release_name, candidate, utility_id, outage_code,
               CASE WHEN candidate NOT IN ('code', 'event') THEN started_at END,
               CASE WHEN candidate IN ('unit', 'full') THEN unit_id END,
               CASE WHEN candidate IN ('feeder', 'full') THEN feeder END,
               CASE WHEN candidate = 'event' THEN [event_code, occurrence_code] END)
GROUP BY release_name, candidate
