-- uses: facts_by_history
SELECT history, unit_id, period, count(*) AS events, sum(f.affected)::BIGINT AS affected,
       sum(f.affected * minutes) / 60 AS customer_hours,
       list_sum(max(f.affected * minutes, 5)) / nullif(sum(f.affected * minutes), 0) AS top_share
FROM facts_by_history f
GROUP BY ALL
