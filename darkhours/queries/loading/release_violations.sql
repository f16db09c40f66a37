-- uses: checked_rows
SELECT release_name, rule, violations,
       max(violations) OVER (PARTITION BY release_name) = 0 AS loadable
FROM (SELECT release_name,
             count(*) FILTER (bad_time) AS bad_time,
             count(*) FILTER (seen AND utility_id IS NULL) AS null_utility,
             count(*) FILTER (seen AND unit_id IS NULL) AS null_unit,
             count(*) FILTER (seen AND outage_code IS NULL) AS null_code,
             count(*) FILTER (seen AND affected IS NULL) AS null_affected,
             count(*) FILTER (seen AND NOT valid_period) AS bad_period,
             count(*) FILTER (seen AND municipality BETWEEN 1000000 AND 9999999
                              AND state_prefix IS NULL) AS unknown_state,
             count(DISTINCT unit_id) FILTER (seen AND owners > 1) AS shared_unit
      FROM (SELECT *, has_times AND NOT bad_time AS seen,
                   count(DISTINCT utility_id) OVER (PARTITION BY release_name, unit_id, seen)
                       AS owners
            FROM checked_rows
            LEFT JOIN state_prefixes ON state_prefix::VARCHAR = left(municipality::VARCHAR, 2))
      GROUP BY release_name)
UNPIVOT (violations FOR rule IN (bad_time, null_utility, null_unit, null_code, null_affected,
                                 bad_period, unknown_state, shared_unit))
