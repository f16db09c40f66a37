-- The raw rows of the latest publication of each year.
-- uses: raw_rows
SELECT * FROM raw_rows WHERE release_name IN ('outages_2024', 'outages_2025', 'outages_2026')
