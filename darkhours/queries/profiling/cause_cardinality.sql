-- uses: yearly_rows, cause_normalization
SELECT release_name, field, count(DISTINCT value) AS distinct_values
FROM (SELECT release_name, layout, cause, normalized AS cause_normalized, cause_origin, outage_type,
             cause_group, cause_detail
      FROM yearly_rows LEFT JOIN cause_normalization USING (cause))
UNPIVOT INCLUDE NULLS (value FOR field IN (
    cause, cause_normalized, cause_origin, outage_type, cause_group, cause_detail))
WHERE (field IN ('cause', 'cause_normalized')) = (layout = 'legacy')
GROUP BY ALL
