-- uses: raw_series
SELECT release_name, start_month, count(*) AS units, median(events) AS median_events,
       median(raw_dec) AS median_dec, 100 * units / max(units) OVER () AS coverage_pct
FROM raw_series
GROUP BY release_name, start_month
