-- uses: aggregate_indicators, outage_facts
SELECT unit_id, period, events, count(*) FILTER (excluded) AS excluded_events, dec_approx,
       CASE WHEN dec_approx IS NOT NULL
            THEN coalesce(sum(f.affected * minutes) FILTER (excluded IS NOT TRUE), 0) / 60 / active
       END AS net_dec,
       CASE WHEN dec_approx IS NOT NULL
            THEN coalesce(sum(f.affected) FILTER (excluded IS NOT TRUE), 0) / active
       END AS net_fec
FROM aggregate_indicators
JOIN outage_facts f USING (unit_id, period)
WHERE period >= 202601
GROUP BY unit_id, period, events, dec_approx, active
