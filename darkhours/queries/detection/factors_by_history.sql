-- uses: past_by_history
SELECT history, period, calendar_month, count(*) AS points,
       median(dec_approx) / nullif(any_value(overall), 0) AS factor
FROM (SELECT *, median(dec_approx) OVER (PARTITION BY history, period) AS overall
      FROM past_by_history WHERE trusted)
GROUP BY ALL
