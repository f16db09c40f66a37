-- The facts of 2025 and of 2026 after the final publication is merged over the earlier one.
-- uses: cleaned_rows
SELECT *,
       CASE WHEN earlier THEN 'retained'
            WHEN count(*) OVER same_fact = 1 THEN 'inserted'
            WHEN count(DISTINCT (layout, ended_at, period, affected, municipality, outage_type,
                                 cause, exclusion_reason, event_code, occurrence_code))
                 OVER same_fact = 1 THEN 'unchanged'
            ELSE 'updated' END AS action,
       max(period) FILTER (earlier) OVER same_fact AS previous_period
FROM (SELECT *, release_name LIKE '%prior' AS earlier
      FROM cleaned_rows WHERE release_name <> 'outages_2024')
WINDOW same_fact AS (PARTITION BY layout, utility_id, outage_code, unit_id, feeder, started_at, seq)
QUALIFY NOT earlier OR count(*) OVER same_fact = 1
