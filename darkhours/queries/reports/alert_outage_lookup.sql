-- uses: monthly_bulletin, outage_facts, aggregate_indicators
SELECT period, f.utility_id, outage_code, unit_id, feeder, started_at, seq, ended_at, f.affected,
       cause, f.affected * minutes / 60 AS customer_hours,
       f.affected * minutes / 60 / i.active AS dec_part
FROM (SELECT period, unnest(top_units) AS unit_id FROM monthly_bulletin)
JOIN outage_facts f USING (period, unit_id)
JOIN aggregate_indicators i USING (period, unit_id)
