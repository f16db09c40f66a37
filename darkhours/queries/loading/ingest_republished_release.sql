-- uses: republished_facts
SELECT utility_id, outage_code, unit_id, feeder, started_at, seq, ended_at, period, minutes,
       affected, municipality, outage_type, cause, exclusion_reason, excluded, event_code,
       occurrence_code, action, previous_period
FROM republished_facts
WHERE layout = 'new'
