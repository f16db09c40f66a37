-- uses: outage_facts
SELECT p.utility_id, p.start_month, p.peak_affected, p.peak_at, count(*) AS open_facts,
       count(DISTINCT f.unit_id) AS open_units
FROM (SELECT utility_id, strftime(moment, '%Y%m')::INTEGER AS start_month,
             customers_out::BIGINT AS peak_affected, moment AS peak_at
      FROM (SELECT *, sum(step) OVER (PARTITION BY utility_id ORDER BY moment) AS customers_out
            FROM (SELECT utility_id, unnest([started_at, ended_at]) AS moment,
                         unnest([affected, -affected]) AS step, unnest([true, false]) AS starts
                  FROM outage_facts WHERE ended_at > started_at))
      WHERE starts
      QUALIFY row_number() OVER (PARTITION BY utility_id, start_month
                                 ORDER BY customers_out DESC, moment) = 1) p
JOIN outage_facts f
  ON f.utility_id = p.utility_id AND f.started_at <= p.peak_at AND p.peak_at < f.ended_at
GROUP BY ALL
