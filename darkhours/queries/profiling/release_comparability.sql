-- uses: raw_series
SELECT count(*) AS pairs, median(b.events / a.events) AS events_ratio,
       median(b.customer_hours / a.customer_hours) FILTER (a.customer_hours <> 0) AS hours_ratio
FROM raw_series a
JOIN raw_series b ON b.unit_id = a.unit_id AND b.start_month % 100 = a.start_month % 100
WHERE a.release_name = 'outages_2025' AND b.release_name = 'outages_2026'
  AND a.start_month % 100 <= 7
