-- uses: outage_facts, municipality_dimension, detect_anomalies
SELECT coalesce(state, 'unknown') AS state, period, count(*) AS events,
       sum(f.affected)::BIGINT AS affected, sum(f.affected * minutes) / 60 AS customer_hours,
       count(DISTINCT unit_id) AS units,
       count(DISTINCT unit_id) FILTER (severity IN ('high', 'moderate')) AS alert_units,
       count(DISTINCT d.utility_id) FILTER (severity IN ('high', 'moderate')) AS alert_utilities
FROM outage_facts f
LEFT JOIN municipality_dimension USING (municipality)
LEFT JOIN detect_anomalies d USING (period, unit_id)
WHERE layout = 'new'
GROUP BY ALL
