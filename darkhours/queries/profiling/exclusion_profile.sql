-- uses: yearly_rows
SELECT sum(outages)::BIGINT AS row_count, sum(outages - recorded)::BIGINT AS null_reasons,
       sum(exempted)::BIGINT AS excluded_rows, 100 * excluded_rows / row_count AS excluded_pct,
       quantile_cont(exempted / outages, 0.5) AS p50_rate,
       quantile_cont(exempted / outages, 0.9) AS p90_rate,
       quantile_cont(exempted / outages, 0.99) AS p99_rate
FROM (SELECT count(*) AS outages, count(exclusion_reason) AS recorded,
             count(nullif(exclusion_reason, 'Não houve Expurgo')) AS exempted
      FROM yearly_rows WHERE release_name = 'outages_2026' GROUP BY unit_id)
