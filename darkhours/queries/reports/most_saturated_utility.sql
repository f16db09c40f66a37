-- uses: fleet_saturation, utility_dimension
SELECT period, utility_id, utility_code, saturation, alerts, evaluated, regional_event
FROM fleet_saturation
JOIN utility_dimension USING (utility_id)
WHERE evaluated >= 10
QUALIFY rank() OVER (PARTITION BY period ORDER BY saturation DESC, alerts DESC, utility_id) = 1
