-- uses: facts_by_history
SELECT utility_id, outage_code, unit_id, feeder, started_at, seq, layout, ended_at, period, minutes,
       affected, municipality, outage_type, cause, exclusion_reason, excluded, event_code,
       occurrence_code
FROM facts_by_history
WHERE history = 'yearly'
