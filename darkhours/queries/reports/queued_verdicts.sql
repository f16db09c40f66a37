-- Every verdict with its names and its position in the unfiltered queue of its period.
-- uses: detect_anomalies, unit_dimension, utility_dimension
SELECT d.*, u.unit_name, o.utility_code, o.last_submission,
       (severity IN ('high', 'moderate')) IS TRUE AS alert,
       period // 100 * 12 + period % 100 AS month_number,
       row_number() OVER (PARTITION BY period ORDER BY affected DESC NULLS LAST, d.unit_id)
           AS queue_place
FROM detect_anomalies d
JOIN unit_dimension u ON u.unit_id = d.unit_id
JOIN utility_dimension o ON o.utility_id = d.utility_id
