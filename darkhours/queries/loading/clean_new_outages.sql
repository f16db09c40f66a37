-- uses: cleaned_rows
SELECT utility_id, outage_code, unit_id, feeder, started_at, seq, ended_at, period, minutes,
       affected, municipality, outage_type, cause, exclusion_reason, excluded, event_code,
       occurrence_code, active
FROM cleaned_rows
WHERE release_name = 'outages_2026'
