-- uses: yearly_rows
WITH coded AS (
    SELECT utility_id, municipality, left(municipality::VARCHAR, 2) AS prefix,
           municipality BETWEEN 1000000 AND 9999999 AS well_formed
    FROM yearly_rows WHERE release_name = 'outages_2026'),
senders AS (
    SELECT utility_id, count(*) AS malformed FROM coded WHERE NOT well_formed GROUP BY ALL)
SELECT count(DISTINCT municipality) AS codes, count(DISTINCT prefix) AS prefixes,
       count(DISTINCT municipality) FILTER (well_formed) AS valid_codes,
       count(DISTINCT prefix) FILTER (well_formed) AS valid_prefixes,
       count(*) FILTER (NOT well_formed) AS malformed_rows,
       count(*) - count(municipality) AS null_rows,
       ARRAY(SELECT utility_id FROM senders ORDER BY malformed DESC, utility_id LIMIT 10)
           AS worst_utility_ids,
       ARRAY(SELECT malformed FROM senders ORDER BY malformed DESC LIMIT 10) AS worst_counts
FROM coded
