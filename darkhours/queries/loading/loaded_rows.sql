-- Cleaned rows under each history, that is each sequence of loads, that a query looks at.
-- uses: cleaned_rows
SELECT history, load_order, c.*
FROM cleaned_rows c
JOIN (SELECT history, unnest(releases) AS release_name,
             generate_subscripts(releases, 1) AS load_order
      FROM (VALUES
          ('yearly', ['outages_2024', 'outages_2025', 'outages_2026']),
          ('first', ['outages_2024']),
          ('legacy', ['outages_2024', 'outages_2025']),
          ('before', ['outages_2024', 'outages_2025', 'outages_2026_prior']),
          ('after', ['outages_2024', 'outages_2025', 'outages_2026_prior', 'outages_2026']),
          ('first_2026', ['outages_2026_prior']),
          ('both_2026', ['outages_2026_prior', 'outages_2026'])) h (history, releases)
     ) USING (release_name)
