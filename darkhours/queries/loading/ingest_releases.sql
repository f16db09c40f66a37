-- uses: yearly_rows, loaded_rows, release_violations, periods_by_history, verdicts_by_history
WITH runs AS (
    SELECT *, (SELECT bool_and(loadable) FROM release_violations v
               WHERE v.release_name = r.release_name) AS succeeded
    FROM (VALUES (1::BIGINT, 'outages_2024', 'legacy', 2024, 'first'),
                 (2, 'outages_2025', 'legacy', 2025, 'legacy'),
                 (3, 'outages_2026', 'new', 2026, 'yearly')
         ) r (run_id, release_name, layout, file_year, history)
    QUALIFY count(*) FILTER (NOT succeeded) OVER (
        ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
cleaning AS (
    SELECT release_name, count(*) AS rows_read, count(*) FILTER (NOT dated) AS undated,
           count(*) FILTER (dated AND NOT kept) AS duplicates,
           count(*) FILTER (kept AND feeder IS NULL) AS null_feeder,
           count(*) FILTER (kept AND municipality NOT BETWEEN 1000000 AND 9999999)
               AS bad_municipality,
           count(*) FILTER (kept AND clock_minutes > 10080) AS long_duration
    FROM (SELECT *, dated AND (layout = 'legacy' OR preference = 1) AS kept FROM yearly_rows)
    GROUP BY ALL),
merging AS (
    SELECT release_name, count(*) FILTER (before IS NULL) AS inserted,
           count(*) FILTER (before IS NOT NULL AND before IS DISTINCT FROM now) AS updated,
           count(*) FILTER (before IS NOT DISTINCT FROM now) AS unchanged
    FROM (SELECT release_name,
                 struct_pack(layout, ended_at, period, affected, municipality, outage_type, cause,
                             exclusion_reason, event_code, occurrence_code) AS now,
                 lag(now) OVER (
                     PARTITION BY utility_id, outage_code, unit_id, feeder, started_at, seq
                     ORDER BY load_order) AS before
          FROM loaded_rows WHERE history = 'yearly')
    GROUP BY ALL),
aggregating AS (
    SELECT history, sum(units)::BIGINT AS unit_months FROM periods_by_history GROUP BY ALL),
detecting AS (
    SELECT history, count(*) AS periods_detected, sum(alerting)::BIGINT AS alerts,
           arg_max(silent, period) AS absent_utilities
    FROM (SELECT history, period, count(*) FILTER (severity IN ('high', 'moderate')) AS alerting,
                 count(DISTINCT utility_id) FILTER (absence_reason = 'utility_absent') AS silent
          FROM verdicts_by_history JOIN runs USING (history)
          WHERE period // 100 = file_year
          GROUP BY ALL)
    GROUP BY ALL)
SELECT run_id, release_name, layout, if(succeeded, 'success', 'failed') AS status,
       coalesce(if(succeeded, COLUMNS(* EXCLUDE (run_id, release_name, layout, file_year, history,
                                                 succeeded)), 0), 0)
FROM (SELECT * FROM runs
      LEFT JOIN cleaning USING (release_name)
      LEFT JOIN merging USING (release_name)
      LEFT JOIN aggregating USING (history)
      LEFT JOIN detecting USING (history))
