-- uses: rollup_by_history, units_by_history, customers_by_history
SELECT history, unit_id, period, utility_id, events, affected, customer_hours, top_share, active,
       active_outlier IS TRUE AS active_outlier,
       CASE WHEN usable THEN customer_hours / active END AS dec_approx,
       CASE WHEN usable THEN affected / active END AS fec_approx,
       2 * period_units >= max(period_units) OVER (PARTITION BY history) AS period_covered,
       2 * fleet_units >= median(fleet_units) FILTER (fleet_place = 1)
           OVER (PARTITION BY history, utility_id) AS utility_covered
FROM (SELECT *, active > 0 AND NOT active_outlier AS usable,
             count(*) OVER (PARTITION BY history, period) AS period_units,
             count(*) OVER (PARTITION BY history, period, utility_id) AS fleet_units,
             row_number() OVER (PARTITION BY history, period, utility_id) AS fleet_place
      FROM rollup_by_history
      JOIN units_by_history USING (history, unit_id)
      LEFT JOIN customers_by_history USING (history, unit_id, period))
