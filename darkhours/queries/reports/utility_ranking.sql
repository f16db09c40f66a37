-- uses: utility_scorecard, paired_year_on_year, utility_dimension
SELECT period, sort_by,
       rank() OVER (
           PARTITION BY period, sort_by
           ORDER BY CASE sort_by
                    WHEN 'fec' THEN round(median_fec::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
                    WHEN 'change' THEN round(change_pct::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
                    END DESC NULLS LAST,
                    median_dec DESC, utility_id)::INTEGER AS place,
       utility_id, utility_code, s.units, median_dec, median_fec, change_pct, overlap, high,
       moderate, saturation
FROM (SELECT *, unnest(['dec', 'fec', 'change']) AS sort_by FROM utility_scorecard) s
JOIN paired_year_on_year USING (period, utility_id)
JOIN utility_dimension USING (utility_id)
QUALIFY place <= 20
