-- uses: utility_ranking, utility_scorecard, paired_year_on_year
SELECT period, sort_by, place, printf('%04d-%02d', period // 100, period % 100) AS period_label,
       utility_code,
       lpad(utility_id::VARCHAR, greatest(length(utility_id::VARCHAR), 14)::INTEGER, '0')
           AS utility_tax_id,
       r.units, s.active,
       round(r.median_dec::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS dec_approx,
       round(r.median_fec::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS fec_approx,
       {'previous_dec': round(y.previous_dec::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE,
        'change_pct': round(y.change_pct::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE,
        'paired_units': y.paired_units,
        'overlap': round(y.overlap::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE,
        'reason': y.reason} AS previous_year,
       r.high, r.moderate, round(r.saturation::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS saturation
FROM utility_ranking r
JOIN utility_scorecard s USING (period, utility_id)
JOIN paired_year_on_year y USING (period, utility_id)
