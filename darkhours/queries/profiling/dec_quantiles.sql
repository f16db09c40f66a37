-- uses: raw_series
SELECT release_name, count(raw_dec) AS unit_months, quantile_cont(raw_dec, 0.5) AS p50_dec,
       quantile_cont(raw_dec, 0.9) AS p90_dec, quantile_cont(raw_dec, 0.99) AS p99_dec,
       max(raw_dec) AS max_dec
FROM (VALUES ('outages_2024'), ('outages_2025'), ('outages_2026')) r (release_name)
LEFT JOIN (FROM raw_series WHERE active > 0) USING (release_name)
GROUP BY release_name
