-- uses: reconfigurations_by_history
SELECT * EXCLUDE (history),
       format('The customer count moved from about {} to about {} and stayed there.',
              round(median_before)::BIGINT, round(median_after)::BIGINT) AS note
FROM reconfigurations_by_history
WHERE history = 'yearly'
