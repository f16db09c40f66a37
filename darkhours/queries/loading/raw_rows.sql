-- Every row of both layouts.
-- uses: legacy_rows, new_rows
SELECT *,
       started_at IS NOT NULL AND ended_at IS NOT NULL AS dated,
       strftime(started_at, '%Y%m')::INTEGER AS start_month,
       date_sub('minute', date_trunc('minute', started_at), date_trunc('minute', ended_at))
           AS clock_minutes
FROM (SELECT * FROM legacy_rows UNION ALL BY NAME SELECT * FROM new_rows)
