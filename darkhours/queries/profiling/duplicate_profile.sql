-- uses: duplicate_rows
SELECT utility_id, count(DISTINCT (outage_code, started_at)) AS repeated_keys,
       count(*) AS row_count, count(*) FILTER (second(ended_at) = 0) AS whole_minute_ends,
       count(*) FILTER (second(ended_at) > 0) AS precise_ends
FROM duplicate_rows
WHERE release_name = 'outages_2026'
GROUP BY utility_id
