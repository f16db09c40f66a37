-- uses: republished_facts
SELECT utility_id, period,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged,
       count(*) FILTER (action = 'retained') AS retained,
       sum(f.affected)::BIGINT AS affected, sum(f.affected * minutes) / 60 AS customer_hours
FROM republished_facts f
WHERE layout = 'legacy'
GROUP BY ALL
