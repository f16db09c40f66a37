-- uses: yearly_rows
SELECT release_name, field,
       rank() OVER (PARTITION BY release_name, field
                    ORDER BY count(*) DESC, field_value NULLS LAST) AS place,
       field_value, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY release_name, field) AS pct
FROM (SELECT release_name, layout, outage_type, motive::VARCHAR AS motive, cause, exclusion_reason,
             left(municipality::VARCHAR, 2) AS state_prefix
      FROM yearly_rows)
UNPIVOT INCLUDE NULLS (
    field_value FOR field IN (outage_type, motive, cause, exclusion_reason, state_prefix))
WHERE field = 'outage_type' OR (field IN ('motive', 'cause')) = (layout = 'legacy')
GROUP BY release_name, field, field_value
