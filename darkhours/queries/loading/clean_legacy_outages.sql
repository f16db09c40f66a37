-- uses: cleaned_rows
SELECT release_name, utility_id, outage_code, unit_id, feeder, started_at, seq, ended_at, period,
       minutes, affected, active, outage_type, cause
FROM cleaned_rows
WHERE release_name IN ('outages_2024', 'outages_2025')
