-- uses: yearly_rows
SELECT release_name, count(*) - count(ended_at) AS without_end, count(clock_minutes) AS dated,
       count(*) FILTER (clock_minutes < 0) AS negative,
       count(*) FILTER (clock_minutes = 0) AS zero,
       count(*) FILTER (clock_minutes > 1440) AS over_day,
       count(*) FILTER (clock_minutes > 10080) AS over_week,
       median(clock_minutes) AS median_minutes, quantile_cont(clock_minutes, 0.95) AS p95_minutes,
       max(clock_minutes) AS max_minutes
FROM yearly_rows
GROUP BY release_name
