-- uses: aggregate_indicators, period_coverage, submission_failures
SELECT t.period, u.unit_id,
       count(*) FILTER (s.failed)::INTEGER AS submission_gaps,
       count(*) FILTER (NOT s.failed AND NOT list_contains(u.months, s.period))::INTEGER
           AS unit_gaps
FROM (SELECT unit_id, utility_id, list(period) AS months FROM aggregate_indicators GROUP BY ALL) u
JOIN submission_failures s ON s.utility_id = u.utility_id AND s.period >= list_min(u.months)
JOIN period_coverage t ON t.period > s.period AND t.detectable
GROUP BY ALL
